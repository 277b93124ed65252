"""DuckDB SQL equivalents of the ``texts`` queries."""

from fitgrade.queries.inputs_sql import (
    CORE_FEATURES,
    RULE_LEVEL,
    TOKEN,
    WITH_SCORES,
    folded,
)

RULE_CLASSIFY = f"""
SELECT raw_value, {TOKEN} AS token, {RULE_LEVEL} AS level, if(level IS NULL, NULL, 'high') AS confidence, n_rows
FROM (SELECT raw_value, count(*) AS n_rows FROM equipment GROUP BY ALL)
"""

VALUE_FREQUENCY = """
SELECT feature, raw_value, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS share
FROM equipment GROUP BY feature, raw_value
"""

FEATURE_CARDINALITY = """
SELECT feature, count(DISTINCT raw_value) AS n_distinct_values
FROM equipment WHERE feature IN ('abs', 'seat_belt_pretensioner', 'day_run_lights')
GROUP BY feature ORDER BY n_distinct_values DESC, feature
"""

RESIDUAL_PAIRS = f"""{WITH_SCORES}
SELECT feature, raw_value, n_rows, llm_level AS level, confidence FROM core_pairs WHERE filled AND rule_level IS NULL
"""

PENDING_PAIRS = f"{WITH_SCORES} SELECT * FROM pending"

STRATIFIED_VALIDATION_SAMPLE = f"""{WITH_SCORES}
SELECT feature, raw_value, rule_level,
       row_number() OVER (stratum ORDER BY md5('42:' || feature || '||' || raw_value), raw_value)::INT AS sample_rank,
       count(*) OVER stratum AS stratum_pairs
FROM core_pairs WHERE rule_level IS NOT NULL
WINDOW stratum AS (PARTITION BY feature, rule_level) QUALIFY sample_rank <= 5
"""

VALUE_SPELLING_FAMILIES = f"""{WITH_SCORES}, texts AS (
    SELECT {folded("raw_value")} AS text, sum(n_rows)::BIGINT AS n_rows
    FROM core_pairs WHERE filled AND rule_level IS NULL GROUP BY ALL
), shortened AS (
    SELECT text, place, text[:place - 1] || text[place + 1:] AS rest
    FROM (SELECT text, unnest(range(1, length(text) + 1)) AS place FROM texts WHERE length(text) >= 4)
), deletions AS (
    SELECT text, rest FROM shortened WHERE length(rest) >= 4 AND rest IN (SELECT text FROM texts)
), links AS (
    SELECT a.text, b.text AS other FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT text, rest FROM deletions UNION SELECT rest, text FROM deletions
), reached (text, other) AS (
    SELECT text, text FROM texts
    UNION SELECT reached.text, links.other FROM reached JOIN links ON reached.other = links.text
)
SELECT own.text AS folded_value, own.n_rows,
       first(relative.text ORDER BY relative.n_rows DESC, relative.text) AS family_value, count(*) AS family_size
FROM texts own JOIN reached USING (text) JOIN texts AS relative ON relative.text = reached.other GROUP BY ALL
"""

_TRIGRAMS = "list_distinct(list_transform(range(1, length(text) - 1), lambda place: text[place:place + 2]))"

SIMILAR_CACHED_VALUES = f"""{WITH_SCORES}, wanted AS (
    SELECT feature, raw_value, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, {_TRIGRAMS} AS grams FROM (SELECT *, {folded("raw_value")} AS text FROM pending))
), known AS (
    SELECT feature, raw_value AS cached_value, level AS cached_level, len(grams) AS cached_size, unnest(grams) AS gram
    FROM (SELECT *, {_TRIGRAMS} AS grams FROM (SELECT *, {folded("raw_value")} AS text FROM label_cache))
)
SELECT feature, raw_value, cached_value, cached_level, count(*) / (size + cached_size - count(*)) AS similarity
FROM wanted JOIN known USING (feature, gram)
GROUP BY feature, raw_value, cached_value, cached_level, size, cached_size HAVING similarity >= 0.6
"""

LABEL_COVERAGE = f"""{WITH_SCORES}
SELECT coalesce(feature, 'ALL') AS feature, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
       sum(if(rule_level IS NULL, 0, n_rows)) / sum(n_rows) AS rule_share,
       sum(if(coalesce(rule_level, llm_level) IS NULL, 0, n_rows)) / sum(n_rows) AS resolved_share,
       count(*) FILTER (filled) AS n_pairs, count(*) FILTER (filled AND rule_level IS NULL) AS n_residual_pairs,
       count(*) FILTER (filled AND rule_level IS NULL AND llm_level IS NULL) AS n_pending_pairs
FROM core_pairs GROUP BY ROLLUP (core_pairs.feature)
"""

LABEL_AGREEMENT = f"""{WITH_SCORES}
SELECT rule_level, llm_level, count(n_rows) AS n_pairs, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
       coalesce(100 * n_pairs / nullif(sum(n_pairs) OVER (), 0), 0) AS pair_pct
FROM (SELECT (range // 3)::INT AS rule_level, (range % 3)::INT AS llm_level FROM range(9))
LEFT JOIN core_pairs USING (rule_level, llm_level) GROUP BY rule_level, llm_level
"""

LABEL_DISAGREEMENTS = f"""{WITH_SCORES}
SELECT feature, raw_value, rule_level, llm_level, confidence, n_rows FROM core_pairs WHERE rule_level <> llm_level
"""

CONFLICTING_LABELS = f"""
SELECT {folded("raw_value")} AS folded_value, count(*) FILTER (level = 0) AS n_absent,
       count(*) FILTER (level = 1) AS n_optional, count(*) FILTER (level = 2) AS n_standard,
       coalesce(sum(n), 0)::BIGINT AS n_rows
FROM label_cache
LEFT JOIN (SELECT feature, raw_value, count(*) AS n FROM equipment GROUP BY ALL) USING (feature, raw_value)
WHERE feature IN ({CORE_FEATURES}) AND {RULE_LEVEL} IS NULL GROUP BY folded_value HAVING count(DISTINCT level) > 1
"""
