"""Dataset profiles: column roles and the rules for parsing and cleaning values.

Every operator takes its column roles, spellings and vocabulary from a :class:`Profile`. ``VEHICLES``
describes the vehicle listings; use ``dataclasses.replace`` to adapt it to another wide table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

ABSENT, OPTIONAL, STANDARD = LEVELS = (0, 1, 2)
LEVEL_NAMES = {ABSENT: "absent", OPTIONAL: "optional", STANDARD: "standard"}

# Classifier confidence in a label; "low" indicates a guess.
CONFIDENCE_LEVELS = ("high", "medium", "low")
LOW_CONFIDENCE = "low"

# How a level was determined.
BY_RULE, BY_LABEL, UNRESOLVED = SOURCES = ("rule", "llm", "unresolved")


@dataclass(frozen=True)
class Profile:
    """Column roles and vocabulary of one dataset.

    Attributes:
        descriptive_columns: Name and Spark type of each known non-equipment column.
        core_features: Equipment columns whose values indicate a level. Only these are scored.
        other_features: Equipment columns that are stored but never scored.
        aliases: Mapping from alternative lower-case header names to canonical column names.
        missing_tokens: CSV field values parsed as null.
        placeholders: Per column, the numeric sentinel value that means "not recorded".
        code_fixes: Per column of upper-case codes, a mapping from known typos to corrections.
        spellings: Per categorical column, a mapping from lower-cased variants to the canonical spelling.
        counts_in_text: Per free-text column, the output column for the first number extracted from it.
        rule_levels: Mapping from keyword to level, for values that need no classifier.
        year, segment, outcome, make, model: The columns that the analyses group and compare by.
        segments: The values of ``segment`` that have enough rows to analyse.
        bin_years: Width of an era in years.
        protocol_year: First year of the current rating protocol.
        dashboard_columns: Descriptive columns of the dashboard extract.
        messy_features: Features whose raw value cardinality is tracked in the analysis report.
    """

    descriptive_columns: Mapping[str, str]
    core_features: tuple[str, ...]
    other_features: tuple[str, ...]
    aliases: Mapping[str, str]
    missing_tokens: tuple[str, ...]
    placeholders: Mapping[str, float]
    code_fixes: Mapping[str, Mapping[str, str]]
    spellings: Mapping[str, Mapping[str, str]]
    counts_in_text: Mapping[str, str]
    rule_levels: Mapping[str, int]
    year: str
    segment: str
    outcome: str
    make: str
    model: str
    segments: tuple[str, ...]
    bin_years: int
    protocol_year: int
    dashboard_columns: tuple[str, ...]
    messy_features: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        """All equipment columns."""
        return self.core_features + self.other_features

    @property
    def column_types(self) -> dict[str, str]:
        """The Spark type of every known column of a delivery."""
        return {**self.descriptive_columns, **dict.fromkeys(self.features, "string")}

    @property
    def repaired_columns(self) -> tuple[str, ...]:
        """The input columns of the cleaning step, required in every delivery."""
        return (
            *self.placeholders,
            *self.code_fixes,
            *self.spellings,
            *self.counts_in_text,
        )

    def with_agency(self, agency: str) -> Profile:
        """Return a copy with aliases for files that prefix the rating agency's columns with its short name."""
        agency_cols = [name for name in self.features if name.startswith("agency_")]
        aliases = {
            name.replace("agency", agency.lower(), 1): name for name in agency_cols
        }
        return replace(self, aliases={**self.aliases, **aliases})


# Equipment that is absent, optional or standard.
_CORE_FEATURES = """
    abs adaptive_cruise_control adl agency_esc anti_theft_device ars auto_crash_notification
    backup_camera beti blind_spot_detection crash_imminent_brake day_run_lights dynamic_brake_support
    frnt_belt_indicator frnt_collision_warning head_sab knee_bolsters lane_departure_warning
    load_limiters pelvis_sab rear_belt_indicator seat_belt_pretensioner torso_sab upper_belt_anchorage
"""

# Locations, types and test results, which do not fit that scale.
_OTHER_FEATURES = """
    agency_backup_camera agency_cib_evaluation agency_crash_imminent_brake agency_dbs_evaluation
    agency_dynamic_brake_support agency_fcw_evaluation agency_frnt_collision_warning
    agency_lane_departure_warning agency_ldw_evaluation anti_theft_device_type ars_loc
    crash_data_recorder dynamic_head_restraint_ind frnt_belt_loc head_restraint_ind
    head_sab_deploy_in_rollover head_sab_loc head_sab_meet_requirements head_sab_mount_loc head_sab_type
    knee_bolsters_loc latch_rear_position load_limiters_loc pelvis_sab_loc pelvis_sab_mount_loc
    pelvis_sab_type seat_belt_pretensioner_loc torso_sab_loc torso_sab_mount_loc torso_sab_type
    upper_belt_anchorage_loc
"""

# Null markers written by spreadsheets and statistics packages. Case-sensitive.
_MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unambiguous keywords. A bare "a" is left to the classifier: it may mean "all" or "available".
_KEYWORDS = {
    STANDARD: ("standard", "std", "std.", "s"),
    OPTIONAL: ("optional", "opt", "o", "avl", "available", "avail"),
    ABSENT: ("not available", "none", "n", "no"),
}

VEHICLES = Profile(
    descriptive_columns={
        "make": "string",
        "model": "string",
        "model_yr": "bigint",
        "body_style": "string",
        "vehicle_type": "string",
        "vehicle_class": "string",
        "drive_train": "string",
        "body_frame": "string",
        "num_of_seating": "string",
        "curb_weight": "double",
        "gross_weight": "double",
        "overall_stars": "double",
        "notes": "string",
    },
    core_features=tuple(_CORE_FEATURES.split()),
    other_features=tuple(_OTHER_FEATURES.split()),
    aliases={},
    missing_tokens=_MISSING_TOKENS,
    placeholders={"curb_weight": 0},
    # Known typos and variant spellings, mapped to their canonical values.
    code_fixes={"drive_train": {"ADW": "AWD", "4X4": "4WD", "4X2": "2WD"}},
    spellings={
        "body_frame": {
            "uni-body": "Uni-Body",
            "uni body": "Uni-Body",
            "body-on-frame": "Body-on-Frame",
            "body on frame": "Body-on-Frame",
            "frame-based": "Body-on-Frame",
        }
    },
    counts_in_text={"num_of_seating": "num_of_seating_min"},
    rule_levels={
        keyword: level for level, keywords in _KEYWORDS.items() for keyword in keywords
    },
    year="model_yr",
    segment="vehicle_type",
    outcome="overall_stars",
    make="make",
    model="model",
    segments=("PC", "MPV", "TRUCK"),
    bin_years=5,
    protocol_year=2011,
    dashboard_columns=(
        "make",
        "model",
        "model_yr",
        "vehicle_type",
        "vehicle_class",
        "drive_train",
        "overall_stars",
    ),
    messy_features=("abs", "seat_belt_pretensioner", "day_run_lights"),
)
