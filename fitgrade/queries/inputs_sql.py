"""DuckDB SQL expressions and CTEs shared across queries."""

from fitgrade.profiles import VEHICLES

_WHITESPACE_PATTERN = r"[\t-\r\x1c- \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from a string expression."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def folded(expr: str) -> str:
    """Build SQL that trims and lowercases a string expression."""
    return f"lower({strip_sql(expr)})"


def listed(values: tuple[str, ...]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def pearson_sql(x: str, y: str) -> str:
    """Build SQL for a Pearson correlation that is null if either input is constant. Assumes ``y`` is non-null."""
    has_variance = (
        f"count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1"
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


CORE_FEATURES = listed(VEHICLES.core_features)
IS_MAIN_TYPE = "vehicle_type IN ('PC', 'MPV', 'TRUCK')"
IS_RATED = "coalesce(NOT isnan(overall_stars), false)"
YEAR_BIN = "(floor(model_yr / 5) * 5)::BIGINT"
PROTOCOL_ERA = (
    "CASE WHEN model_yr >= 2011 THEN 'Post-2011 protocol' ELSE 'Pre-2011 protocol' END"
)
IS_NON_BLANK = f"coalesce({strip_sql('raw_value')} <> '', false)"
TOKEN = strip_sql(
    rf"regexp_replace({folded('raw_value')}, '[(\[][^()\[\]]*[)\]]$', '')"
)

RULE_LEVEL = f"""CASE
    WHEN {TOKEN} IN ('standard', 'std', 'std.', 's') THEN 2
    WHEN {TOKEN} IN ('optional', 'opt', 'o', 'avl', 'available', 'avail') THEN 1
    WHEN {TOKEN} IN ('not available', 'none', 'n', 'no') THEN 0
END"""

HEURISTIC_LEVEL = (
    f"CASE left({folded('raw_value')}, 1) WHEN 's' THEN 2 WHEN 'n' THEN 0 ELSE 1 END"
)

# Shared WITH clause. Callers append further CTEs or the final SELECT.
WITH_SCORES = f"""
WITH RECURSIVE core_pairs AS (
    SELECT feature, raw_value, n_rows, {RULE_LEVEL} AS rule_level, {IS_NON_BLANK} AS filled,
           level AS llm_level, confidence
    FROM (SELECT feature, raw_value, count(*) AS n_rows FROM equipment WHERE feature IN ({CORE_FEATURES}) GROUP BY ALL)
    LEFT JOIN label_cache USING (feature, raw_value)
), pending AS (
    SELECT feature, raw_value, n_rows FROM core_pairs WHERE filled AND rule_level IS NULL AND llm_level IS NULL
), levels AS (
    SELECT vehicle_id, feature, raw_value, coalesce(rule_level, llm_level) AS level, confidence,
           CASE WHEN rule_level IS NOT NULL THEN 'rule' WHEN llm_level IS NOT NULL THEN 'llm'
                ELSE 'unresolved' END AS source
    FROM equipment JOIN core_pairs USING (feature, raw_value)
), scores AS (
    SELECT vehicle_id, avg(level) AS equipment_score, count(*) AS n_features_scored
    FROM levels WHERE level IS NOT NULL GROUP BY ALL
), variants AS (
    SELECT vehicle_id, avg(level) AS score_full, avg(level) FILTER (source = 'rule') AS score_rule_only
    FROM levels GROUP BY ALL
), rated_variants AS (
    SELECT vehicle_id, model_yr, overall_stars, score_full, score_rule_only
    FROM vehicles JOIN variants USING (vehicle_id) WHERE {IS_RATED}
), comparable AS (
    SELECT * FROM vehicles JOIN scores USING (vehicle_id) WHERE {IS_RATED} AND {IS_MAIN_TYPE}
)"""


def grade_equipment_sql(equipment_table: str, label_table: str) -> str:
    """Build SQL that assigns levels to core equipment rows by rule, falling back to ``label_table``."""
    return f"""SELECT vehicle_id, raw_value, rule_level, level AS llm_level, coalesce(rule_level, level) AS level
    FROM (SELECT *, {RULE_LEVEL} AS rule_level FROM {equipment_table} WHERE feature IN ({CORE_FEATURES}))
    LEFT JOIN {label_table} USING (feature, raw_value)"""
