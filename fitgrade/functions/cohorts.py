"""Column expressions for filtering vehicles into analysis cohorts and binning them by era."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitgrade.functions.numbers import is_known
from fitgrade.profiles import VEHICLES, Profile


def is_rated(profile: Profile = VEHICLES) -> Column:
    """Return whether the vehicle has a crash rating."""
    return is_known(F.col(profile.outcome))


def in_main_segment(profile: Profile = VEHICLES) -> Column:
    """Return whether the vehicle type exactly matches a main segment. Spelling variants do not match."""
    return F.col(profile.segment).isin(*profile.segments)


def year_bin(profile: Profile = VEHICLES) -> Column:
    """Return ``yr_bin``, the first year of the vehicle's era, or null if the year is null."""
    year = F.col(profile.year)
    return (year - F.pmod(year, F.lit(profile.bin_years))).alias("yr_bin")


def protocol_era(profile: Profile = VEHICLES) -> Column:
    """Return ``protocol_era``, a pre/post label for the current rating protocol. Null years count as pre-protocol."""
    start_year = profile.protocol_year
    return (
        F.when(F.col(profile.year) >= start_year, f"Post-{start_year} protocol")
        .otherwise(f"Pre-{start_year} protocol")
        .alias("protocol_era")
    )
