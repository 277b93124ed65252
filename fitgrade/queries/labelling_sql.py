"""DuckDB SQL equivalents of the ``labelling`` queries, assuming the offline classifier."""

from fitgrade.queries.inputs_sql import (
    IS_NON_BLANK,
    HEURISTIC_LEVEL,
    RULE_LEVEL,
    WITH_SCORES,
)

_IS_VALID_LABEL = """json_type(entry, 'level') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND try_cast(entry ->> 'level' AS DOUBLE) IN (0, 1, 2) AND (entry ->> 'confidence') IN ('high', 'medium', 'low')"""

# CTE definitions to embed in a WITH clause.
MERGED_REPLIES_CTES = f"""replies AS (
    SELECT DISTINCT reply_id, batch_id, attempt, status, if(json_valid(body), body, '{{}}')::JSON AS document
    FROM label_replies
), answers AS (
    SELECT reply_id, place, try_cast(entry ->> 'index' AS BIGINT) AS item_index, entry,
           coalesce(json_type(entry, 'index') IN ('UBIGINT', 'BIGINT') AND {_IS_VALID_LABEL}, false) AS valid
    FROM (SELECT reply_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
          FROM (SELECT reply_id, json_extract(document, '$.classifications[*]') AS entries FROM replies))
), requested AS (
    SELECT batch_id, (generate_subscripts(pairs, 1) - 1)::INT AS item_index, unnest(pairs, recursive := true)
    FROM label_batches
), gaps AS (
    SELECT reply_id, count(*) AS n_gaps
    FROM replies JOIN requested USING (batch_id) ANTI JOIN answers USING (reply_id, item_index) GROUP BY ALL
), verdicts AS (
    SELECT reply_id, batch_id, attempt,
           CASE WHEN batch_id NOT IN (SELECT batch_id FROM label_batches) THEN 'unknown_batch'
                WHEN status IS DISTINCT FROM 200 THEN 'call_failed'
                WHEN json_type(document, '$.classifications') IS DISTINCT FROM 'ARRAY'
                     OR reply_id IN (SELECT reply_id FROM answers WHERE NOT valid) THEN 'malformed'
                WHEN n_gaps > 0 THEN 'incomplete' ELSE 'accepted' END AS verdict,
           coalesce(n_gaps, 0)::INT AS n_gaps
    FROM replies LEFT JOIN gaps USING (reply_id)
), answered AS (
    SELECT batch_id, item_index, feature, raw_value, try_cast(entry ->> 'level' AS INT) AS level,
           entry ->> 'confidence' AS confidence, reply_id
    FROM (SELECT batch_id, first(reply_id ORDER BY attempt, reply_id) AS reply_id
          FROM verdicts WHERE verdict = 'accepted' GROUP BY batch_id)
    JOIN requested USING (batch_id) JOIN answers USING (reply_id, item_index)
    QUALIFY row_number() OVER (PARTITION BY batch_id, item_index ORDER BY place DESC) = 1
), merged AS (
    SELECT *, NULL::BIGINT AS batch_id FROM label_cache
    UNION ALL
    SELECT feature, raw_value, level, confidence, 'llm', batch_id
    FROM answered ANTI JOIN label_cache USING (feature, raw_value)
    WHERE feature IS NOT NULL AND raw_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feature, raw_value ORDER BY batch_id, item_index) = 1
)"""

IMPORTED_LABELS_CTE = f"""imported AS (
    SELECT entry ->> 'feature' AS feature, entry ->> 'value' AS raw_value,
           try_cast(entry ->> 'level' AS INT) AS level, entry ->> 'confidence' AS confidence,
           entry ->> 'source' AS source, file_id
    FROM (SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
          FROM (SELECT file_id, json_extract(if(json_valid(content), content, '{{}}'), '$.*') AS entries
                FROM cache_files))
    WHERE json_type(entry, 'feature') = 'VARCHAR' AND json_type(entry, 'value') = 'VARCHAR' AND {_IS_VALID_LABEL}
    QUALIFY row_number() OVER (PARTITION BY feature, raw_value ORDER BY file_id, place DESC) = 1
)"""

CLASSIFY_RESIDUAL_VALUES = f"""{WITH_SCORES}
SELECT *, false AS is_new FROM label_cache
UNION ALL SELECT feature, raw_value, {HEURISTIC_LEVEL}, 'low', 'llm', true FROM pending
"""

CLASSIFY_CHOSEN_FEATURES = f"""
WITH pairs AS (
    SELECT feature, {RULE_LEVEL} IS NULL AS residual,
           CASE WHEN residual AND level IS NULL THEN {HEURISTIC_LEVEL} END AS added
    FROM (SELECT DISTINCT feature, raw_value FROM equipment) LEFT JOIN label_cache USING (feature, raw_value)
    WHERE {IS_NON_BLANK}
)
SELECT feature, count(residual) AS n_pairs, count(*) FILTER (residual) AS n_residual, count(added) AS n_added,
       count(*) FILTER (added = 0) AS n_absent, count(*) FILTER (added = 1) AS n_optional,
       count(*) FILTER (added = 2) AS n_standard,
       count(added) + (SELECT count(*) FROM label_cache c WHERE c.feature = chosen.feature) AS n_cached_after
FROM (SELECT unnest(['abs', 'crash_data_recorder', 'agency_backup_camera']) AS feature) chosen
LEFT JOIN pairs USING (feature) GROUP BY feature
"""

VALIDATE_CLASSIFIER = f"""{WITH_SCORES}, compared AS (
    SELECT feature, raw_value, rule_level, coalesce(p.llm_level, {HEURISTIC_LEVEL}) AS llm_level,
           p.llm_level IS NOT NULL AS was_cached
    FROM core_pairs p WHERE rule_level IS NOT NULL ORDER BY feature, raw_value LIMIT 40
)
SELECT *, rule_level = llm_level AS agrees, count(*) OVER () AS n_sample,
       count(*) FILTER (rule_level = llm_level) OVER () AS n_agree, 100 * n_agree / n_sample AS agreement_pct
FROM compared
"""

CHECK_REPLIES = f"""WITH {MERGED_REPLIES_CTES}
SELECT reply_id, batch_id, attempt, verdict, if(verdict IN ('incomplete', 'accepted'), n_gaps, NULL) AS n_missing
FROM verdicts
"""

PARSE_REPLY_LABELS = f"WITH {MERGED_REPLIES_CTES} SELECT * FROM answered"

REQUEUE_UNANSWERED_PAIRS = f"""WITH {MERGED_REPLIES_CTES}
SELECT feature, raw_value, count(DISTINCT batch_id) AS n_batches, min(batch_id) AS first_batch_id,
       count(DISTINCT reply_id) AS n_attempts
FROM (SELECT * FROM requested ANTI JOIN merged USING (feature, raw_value)) LEFT JOIN verdicts USING (batch_id)
WHERE feature IS NOT NULL AND raw_value IS NOT NULL GROUP BY ALL
"""

LABEL_CACHE_IMPORT = f"WITH {IMPORTED_LABELS_CTE} SELECT * FROM imported"

LABEL_CACHE_MERGE = f"WITH {MERGED_REPLIES_CTES} SELECT * FROM merged"

LABEL_CACHE_EXPORT = (
    f"WITH {MERGED_REPLIES_CTES} SELECT * EXCLUDE (batch_id) FROM merged"
)
