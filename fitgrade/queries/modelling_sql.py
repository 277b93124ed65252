"""DuckDB SQL equivalents of the ``modelling`` queries that have a closed-form solution."""

from fitgrade.queries.inputs_sql import WITH_SCORES, YEAR_BIN

# Assuming every vehicle type is present, the slopes solve the 2x2 normal equations on values mean-centred per type.
_WITH_LINEAR_FIT = f"""{WITH_SCORES}, design AS (
    SELECT * FROM comparable WHERE model_yr IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || vehicle_id)[:8], vehicle_id) - 1 AS split_rank,
           if(split_rank < ceil(count(*) OVER () / 5), 'test', 'train') AS split
    FROM design
), centred AS (
    SELECT *, model_yr - avg(model_yr) OVER own AS t, equipment_score - avg(equipment_score) OVER own AS x,
           overall_stars - avg(overall_stars) OVER own AS y
    FROM ranked WHERE split = 'train' WINDOW own AS (PARTITION BY vehicle_type)
), slopes AS (
    SELECT sum(t * t) * sum(x * x) - sum(t * x) ** 2 AS determinant,
           (sum(x * x) * sum(t * y) - sum(t * x) * sum(x * y)) / determinant AS per_year,
           (sum(t * t) * sum(x * y) - sum(t * x) * sum(t * y)) / determinant AS per_score
    FROM centred
), offsets AS (
    SELECT vehicle_type, per_year, per_score,
           avg(overall_stars - per_year * model_yr - per_score * equipment_score) AS base
    FROM centred, slopes GROUP BY ALL
), predictions AS (
    SELECT vehicle_id, vehicle_type, overall_stars,
           base + per_year * model_yr + per_score * equipment_score AS prediction
    FROM ranked JOIN offsets USING (vehicle_type) WHERE split = 'test'
)"""

MODEL_DESIGN_MATRIX = f"""{_WITH_LINEAR_FIT}
SELECT vehicle_id, model_yr, equipment_score, (vehicle_type = 'MPV')::INT AS vehicle_type_mpv,
       (vehicle_type = 'PC')::INT AS vehicle_type_pc, (vehicle_type = 'TRUCK')::INT AS vehicle_type_truck,
       overall_stars
FROM design
"""

HOLDOUT_SPLIT = f"{_WITH_LINEAR_FIT} SELECT vehicle_id, split_rank, split FROM ranked"

LINEAR_COEFFICIENTS = f"""{_WITH_LINEAR_FIT}
SELECT 'intercept' AS term, avg(base) AS coefficient FROM offsets
UNION ALL SELECT 'model_yr', per_year FROM slopes
UNION ALL SELECT 'equipment_score', per_score FROM slopes
UNION ALL SELECT 'vehicle_type_' || lower(vehicle_type), base - avg(base) OVER () FROM offsets
"""

LINEAR_PREDICTIONS = (
    f"{_WITH_LINEAR_FIT} SELECT vehicle_id, overall_stars, prediction FROM predictions"
)

LINEAR_METRICS = f"""{_WITH_LINEAR_FIT}
SELECT coalesce(vehicle_type, 'ALL') AS vehicle_type, count(*) AS n,
       1 - avg((prediction - overall_stars) ** 2) / nullif(var_pop(overall_stars), 0) AS r2,
       avg(abs(prediction - overall_stars)) AS mae
FROM predictions GROUP BY ROLLUP (predictions.vehicle_type) HAVING n > 0
"""

SEGMENT_ERA_FIXED_EFFECTS = f"""{_WITH_LINEAR_FIT}
SELECT count(*) AS n, count(DISTINCT (vehicle_type, {YEAR_BIN})) AS n_groups, regr_slope(y, x) AS within_slope,
       corr(y, x) AS within_corr, regr_slope(overall_stars, equipment_score) AS pooled_slope
FROM (SELECT *, equipment_score - avg(equipment_score) OVER own AS x,
             overall_stars - avg(overall_stars) OVER own AS y
      FROM design WINDOW own AS (PARTITION BY vehicle_type, {YEAR_BIN}))
"""
