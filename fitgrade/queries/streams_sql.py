"""DuckDB SQL for the final output of the ``streams`` queries, where it differs from a batch query's output."""

from fitgrade.queries.deliveries_sql import CLEAN_AND_LOAD
from fitgrade.queries.inputs_sql import grade_equipment_sql
from fitgrade.queries.labelling_sql import CHECK_REPLIES, CLASSIFY_RESIDUAL_VALUES
from fitgrade.queries.scoring_sql import APPLY_EQUIPMENT_CHANGES

STREAM_CLEAN_CSV = f"SELECT * EXCLUDE (vehicle_id) FROM ({CLEAN_AND_LOAD})"

STREAM_CLASSIFY_NEW_VALUES = (
    f"SELECT * EXCLUDE (is_new) FROM ({CLASSIFY_RESIDUAL_VALUES}) WHERE is_new"
)

STREAM_RESCORE_CHANGES = f"""WITH corrected AS ({APPLY_EQUIPMENT_CHANGES})
SELECT vehicle_id, avg(level) AS equipment_score, count(*) AS n_features_scored
FROM ({grade_equipment_sql("corrected", "label_cache")}) WHERE level IS NOT NULL GROUP BY vehicle_id
"""

STREAM_REPLY_HEALTH = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(replied_at))) AS hour_start, count(*) AS n_replies,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(*) FILTER (verdict = 'call_failed') AS n_call_failed,
       count(*) FILTER (verdict IN ('malformed', 'incomplete')) AS n_bad_answer,
       count(*) FILTER (attempt > 1) AS n_retries
FROM ({CHECK_REPLIES}) JOIN (SELECT DISTINCT reply_id, replied_at FROM label_replies) USING (reply_id)
GROUP BY hour_start
"""
