"""DuckDB SQL equivalents of the ``scoring`` queries."""

from fitgrade.queries.deliveries_sql import WITH_DISTINCT_ROWS, unpivot_equipment_sql
from fitgrade.queries.inputs_sql import (
    IS_NON_BLANK,
    HEURISTIC_LEVEL,
    TOKEN,
    WITH_SCORES,
    grade_equipment_sql,
)
from fitgrade.queries.labelling_sql import IMPORTED_LABELS_CTE, MERGED_REPLIES_CTES

RESOLVE_LEVELS = f"{WITH_SCORES} SELECT vehicle_id, feature, level, source FROM levels"

SOURCE_COUNTS = f"""{WITH_SCORES}
SELECT source, count(vehicle_id) AS n
FROM (SELECT unnest(['rule', 'llm', 'unresolved']) AS source) LEFT JOIN levels USING (source) GROUP BY source
"""

SCORE_VARIANTS = f"{WITH_SCORES} SELECT * FROM variants"

RULE_CHANGE_IMPACT = f"""{WITH_SCORES}
SELECT vehicle_id, count(*) FILTER (token = 'a') AS n_matched, avg(level) AS score_before,
       avg(if(token = 'a', 2, level)) AS score_after
FROM (SELECT *, {TOKEN} AS token FROM levels) GROUP BY vehicle_id HAVING n_matched > 0
"""

LOW_CONFIDENCE_IMPACT = f"""{WITH_SCORES}
SELECT vehicle_id, count(*) FILTER (guessed) AS n_guesses, count(level) AS n_features_scored,
       avg(level) AS score_full, avg(level) FILTER (NOT guessed) AS score_confident
FROM (SELECT *, source = 'llm' AND confidence = 'low' AS guessed FROM levels)
GROUP BY vehicle_id HAVING n_guesses > 0
"""

BUILD_EQUIPMENT_SCORES = f"{WITH_SCORES} SELECT * FROM scores"

SCORE_FROM_CACHE_FILES = f"""WITH {IMPORTED_LABELS_CTE}
SELECT vehicle_id, avg(level) AS equipment_score, count(*) AS n_features_scored,
       count(*) FILTER (rule_level IS NULL) AS n_from_labels
FROM ({grade_equipment_sql("equipment", "imported")}) WHERE level IS NOT NULL GROUP BY vehicle_id
"""

LABEL_AND_SCORE_DELIVERY = f"""{WITH_DISTINCT_ROWS}, cells AS ({unpivot_equipment_sql("kept", "vehicle_id")})
SELECT vehicle_id, row_no, avg(coalesce(level, {HEURISTIC_LEVEL})) AS equipment_score, count(*) AS n_features_scored,
       count(rule_level) AS n_rule, count(level) - count(rule_level) AS n_cached, count(*) - count(level) AS n_new
FROM ({grade_equipment_sql("cells", "label_cache")}) JOIN kept USING (vehicle_id) GROUP BY ALL
"""

RESCORE_AFTER_NEW_LABELS = f"""{WITH_SCORES}, {MERGED_REPLIES_CTES}
SELECT vehicle_id, avg(level) AS equipment_score, count(*) AS n_features_scored,
       any_value(scores.equipment_score) AS old_score,
       count(*) - coalesce(any_value(scores.n_features_scored), 0) AS n_newly_resolved
FROM ({grade_equipment_sql("equipment", "merged")}) LEFT JOIN scores USING (vehicle_id)
WHERE level IS NOT NULL GROUP BY vehicle_id
"""

APPLY_EQUIPMENT_CHANGES = f"""
WITH winners AS (
    SELECT vehicle_id, feature, raw_value, change_id FROM equipment_changes
    WHERE vehicle_id IS NOT NULL AND feature IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, feature ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM winners WHERE {IS_NON_BLANK}
UNION ALL SELECT vehicle_id, feature, raw_value, NULL FROM equipment ANTI JOIN winners USING (vehicle_id, feature)
"""
