"""Brute-force reference implementations of the corpus operators, and helpers for building small test inputs."""

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "range",
    "spans",
    "span",
    "salt",
    "cut",
    "scan",
    "doc_key",
    "tokens",
    "root",
    "left",
    "a.b",
]


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with three partitions from the given rows."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    table = pa.Table.from_pylist(
        [dict(zip(empty_df.columns, row, strict=True)) for row in rows],
        empty_df.toArrow().schema,
    )
    return spark.createDataFrame(table, empty_df.schema).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic, null-safe order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def read_stored_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def prose(seed, n_words, vocabulary=5000):
    """Generate reproducible synthetic text with ``n_words`` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words_of(text):
    return (text or "").encode().split()


def simhash(text, shingle_words=3):
    words = [word.lower() for word in words_of(text)]
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``max_distance``."""
    groups = {value: {value} for value in fingerprints}
    for a in groups:
        for b in groups:
            if (
                groups[a] is not groups[b]
                and ((a ^ b) % 2**64).bit_count() <= max_distance
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def deduplicate_word_spans(texts, window):
    """Return each text's words after removing windows that occurred earlier in the input."""
    seen, results = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return results


def duplicate_byte_masks(texts, length):
    """Return a mask per text marking the bytes covered by a duplicated substring of ``length`` bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks, strict=True):
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
    return masks


def kept_bytes(text, duplicate_mask):
    return bytes(
        byte
        for byte, flag in zip((text or "").encode(), duplicate_mask, strict=True)
        if not flag
    )


def top_k(queries, candidates, k):
    def dot_product(query, candidate):
        total = 0
        for a, b in zip(query, candidate, strict=False):
            total += a * b
        return total

    results = []
    for query_id, query in queries:
        scored = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, 0 - score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def compute_target_sizes(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        remaining_budget, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sizes if source not in capped
        ]
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
