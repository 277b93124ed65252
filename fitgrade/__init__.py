"""Grade free-text vehicle equipment on Spark and relate it to crash ratings.

``functions`` builds column expressions and ``operators`` transforms DataFrames. ``sources`` reads and
writes files and tables. ``classifiers`` calls an LLM and ``models`` fits statistical models.
``plans`` and ``streaming`` compose these into jobs that run against a store, and ``queries`` exposes each
result as a single function over a directory of Parquet tables.
"""

from fitgrade.profiles import VEHICLES, Profile
from fitgrade.session import build_session
from fitgrade.sources.store import Store

__all__ = ["VEHICLES", "Profile", "Store", "build_session"]
