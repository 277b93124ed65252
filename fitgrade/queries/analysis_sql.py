"""DuckDB SQL equivalents of the ``analysis`` queries."""

from fitgrade.profiles import VEHICLES
from fitgrade.queries.deliveries_sql import WITH_LOADED_CSV
from fitgrade.queries.inputs_sql import (
    CORE_FEATURES,
    IS_MAIN_TYPE,
    PROTOCOL_ERA,
    IS_RATED,
    WITH_SCORES,
    YEAR_BIN,
    listed,
    pearson_sql,
)
from fitgrade.queries.texts_sql import FEATURE_CARDINALITY

_CORRELATION_AGGREGATES = f"""count(*) AS n, {pearson_sql("score_full", "overall_stars")} AS corr_full,
    {pearson_sql("score_rule_only", "overall_stars")} AS corr_rule_only"""

_CORRELATION_BY_ERA = f"""
SELECT {YEAR_BIN} AS yr_bin, {_CORRELATION_AGGREGATES}
FROM rated_variants WHERE model_yr IS NOT NULL GROUP BY yr_bin ORDER BY yr_bin
"""

TREND_BY_YEAR = f"""
SELECT model_yr, avg(overall_stars) AS avg_overall_stars, count(*) AS n
FROM vehicles WHERE {IS_RATED} GROUP BY ALL ORDER BY model_yr NULLS LAST
"""

TREND_BY_TYPE = f"""
SELECT model_yr, vehicle_type, avg(overall_stars) AS avg_overall_stars, count(*) AS n
FROM vehicles WHERE {IS_RATED} AND {IS_MAIN_TYPE} GROUP BY ALL ORDER BY model_yr NULLS LAST, vehicle_type
"""

SCORE_TREND_BY_TYPE = f"""{WITH_SCORES}
SELECT model_yr, vehicle_type, count(*) AS n, avg(equipment_score) AS avg_score, avg(overall_stars) AS avg_stars
FROM comparable GROUP BY ALL
"""

FEATURE_ADOPTION_BY_YEAR = f"""{WITH_SCORES}
SELECT feature, model_yr, count(*) FILTER (level = 0) AS n_absent, count(*) FILTER (level = 1) AS n_optional,
       count(*) FILTER (level = 2) AS n_standard, count(*) FILTER (level IS NULL) AS n_unresolved,
       n_standard / nullif(count(level), 0) AS standard_share
FROM levels JOIN vehicles USING (vehicle_id) GROUP BY feature, model_yr
"""

MAKE_SCORECARD = f"""{WITH_SCORES}
SELECT make, count(*) AS n, count(DISTINCT model) AS n_models, avg(equipment_score) AS avg_score,
       avg(overall_stars) AS avg_stars, avg(score_lead) AS score_vs_peers, avg(stars_lead) AS stars_vs_peers
FROM (SELECT *, equipment_score - avg(equipment_score) OVER peers AS score_lead,
             overall_stars - avg(overall_stars) OVER peers AS stars_lead
      FROM comparable WHERE model_yr IS NOT NULL WINDOW peers AS (PARTITION BY vehicle_type, model_yr))
GROUP BY make
"""

SEGMENT_PROFILE = f"""{WITH_SCORES}
SELECT vehicle_type, count(*) AS n, count(equipment_score) AS n_scored, avg(equipment_score) AS avg_score,
       avg(overall_stars) AS avg_stars
FROM vehicles LEFT JOIN scores USING (vehicle_id) WHERE {IS_RATED} GROUP BY ALL
"""

COHORT_COVERAGE = f"""{WITH_SCORES}
SELECT {PROTOCOL_ERA} AS protocol_era, {YEAR_BIN} AS yr_bin, count(*) AS n_vehicles,
       count(*) FILTER ({IS_RATED}) AS n_rated, count(equipment_score) AS n_scored,
       count(equipment_score) FILTER ({IS_RATED}) AS n_rated_scored,
       count(equipment_score) FILTER ({IS_RATED} AND {IS_MAIN_TYPE}) AS n_exported
FROM vehicles LEFT JOIN scores USING (vehicle_id) GROUP BY ALL
"""

STORE_INTEGRITY = f"""
SELECT 'vehicles_without_equipment' AS finding, count(*) AS n FROM vehicles ANTI JOIN equipment USING (vehicle_id)
UNION ALL SELECT 'vehicles_with_only_unscored_features', count(*) FROM vehicles SEMI JOIN equipment USING (vehicle_id)
          WHERE vehicle_id NOT IN (SELECT vehicle_id FROM equipment WHERE feature IN ({CORE_FEATURES}))
UNION ALL SELECT 'vehicles_without_year', count(*) FROM vehicles WHERE model_yr IS NULL
UNION ALL SELECT 'ratings_before_the_protocol', count(*) FROM vehicles WHERE {IS_RATED} AND model_yr < 2011
UNION ALL SELECT 'ratings_outside_the_main_types', count(*) FROM vehicles WHERE {IS_RATED} AND ({IS_MAIN_TYPE}) IS NOT true
UNION ALL SELECT 'cells_of_unknown_vehicles', count(*) FROM equipment ANTI JOIN vehicles USING (vehicle_id)
UNION ALL SELECT 'cells_of_unknown_features', count(*) FROM equipment WHERE feature NOT IN ({listed(VEHICLES.features)})
"""

SCORE_OUTCOME_FRAME = f"{WITH_SCORES} SELECT * FROM rated_variants"

SCORE_GAP = f"""{WITH_SCORES}
SELECT count(*) AS n, avg(score_full - score_rule_only) AS mean_diff,
       avg(abs(score_full - score_rule_only)) AS mean_abs_diff
FROM rated_variants WHERE score_rule_only IS NOT NULL
"""

POOLED_CORRELATION = (
    f"{WITH_SCORES} SELECT {_CORRELATION_AGGREGATES} FROM rated_variants"
)

BINNED_CORRELATION = WITH_SCORES + _CORRELATION_BY_ERA

SEGMENT_ERA_CORRELATION = f"""{WITH_SCORES}
SELECT vehicle_type, {YEAR_BIN} AS yr_bin, count(*) AS n,
       {pearson_sql("equipment_score", "overall_stars")} AS corr_score,
       CASE WHEN count(DISTINCT equipment_score) > 1 THEN regr_slope(overall_stars, equipment_score) END AS slope
FROM comparable WHERE model_yr IS NOT NULL GROUP BY vehicle_type, yr_bin
"""

FEATURE_RATING_CORRELATION = f"""{WITH_SCORES}
SELECT feature, {YEAR_BIN} AS yr_bin, count(*) AS n, avg(level) AS avg_level,
       {pearson_sql("level", "overall_stars")} AS corr_level
FROM levels JOIN vehicles USING (vehicle_id)
WHERE level IS NOT NULL AND model_yr IS NOT NULL AND {IS_RATED} GROUP BY feature, yr_bin
"""

MODEL_LINE_UPGRADES = f"""{WITH_SCORES}, yearly AS (
    SELECT make, model, feature, model_yr, avg(level) AS level, avg(overall_stars) AS stars
    FROM levels JOIN vehicles USING (vehicle_id) WHERE level IS NOT NULL AND {IS_RATED} GROUP BY ALL
)
SELECT feature, ['lowered', 'kept', 'raised'][sign(later.level - earlier.level) + 2] AS step,
       count(*) AS n_steps, avg(later.stars - earlier.stars) AS avg_stars_change
FROM yearly earlier JOIN yearly later USING (make, model, feature)
WHERE later.model_yr = earlier.model_yr + 1 GROUP BY ALL
"""


def _unpivot_metrics_sql(
    section: str, query: str, period: str, category: str, *metrics: str
) -> str:
    double_casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in metrics)
    return f"""
    SELECT '{section}' AS section, {period}::BIGINT AS period, {category}::VARCHAR AS category, metric, value
    FROM (SELECT * REPLACE ({double_casts}) FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(metrics)}))"""


TREND_ANALYSIS_REPORT = "\nUNION ALL".join(
    [
        _unpivot_metrics_sql(
            "vehicles", "SELECT count(*) AS n FROM vehicles", "NULL", "NULL", "n"
        ),
        _unpivot_metrics_sql(
            "trend_by_year", TREND_BY_YEAR, "model_yr", "NULL", "avg_overall_stars", "n"
        ),
        _unpivot_metrics_sql(
            "trend_by_type",
            TREND_BY_TYPE,
            "model_yr",
            "vehicle_type",
            "avg_overall_stars",
            "n",
        ),
        _unpivot_metrics_sql(
            "feature_cardinality",
            FEATURE_CARDINALITY,
            "NULL",
            "feature",
            "n_distinct_values",
        ),
        _unpivot_metrics_sql(
            "pooled_correlation",
            POOLED_CORRELATION,
            "NULL",
            "NULL",
            "n",
            "corr_full",
            "corr_rule_only",
        ),
        _unpivot_metrics_sql(
            "binned_correlation",
            BINNED_CORRELATION,
            "yr_bin",
            "NULL",
            "n",
            "corr_full",
            "corr_rule_only",
        ),
    ]
)

EXPORT_DASHBOARD = f"""{WITH_SCORES}
SELECT vehicle_id, make, model, model_yr, vehicle_type, vehicle_class, drive_train, overall_stars,
       equipment_score, n_features_scored, {PROTOCOL_ERA} AS protocol_era
FROM comparable
"""

CSV_EXPORT = f"""
SELECT * REPLACE (nullif(make, '') AS make, nullif(model, '') AS model,
                  nullif(vehicle_class, '') AS vehicle_class, nullif(drive_train, '') AS drive_train)
FROM ({EXPORT_DASHBOARD})
"""

FULL_REFRESH = f"""{WITH_LOADED_CSV}, rated_variants AS (
    SELECT vehicle_id, model_yr, overall_stars, avg(level) AS score_full, avg(rule_level) AS score_rule_only
    FROM loaded_vehicles JOIN loaded_levels USING (vehicle_id) WHERE {IS_RATED} GROUP BY ALL
){_CORRELATION_BY_ERA}"""
