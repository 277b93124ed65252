"""Test the corpus queries and pipeline on stored tables against SQL, brute-force references and held-out labels."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fitgrade.llm import queries, queries_sql
from fitgrade.llm.execution import save_step
from fitgrade.sources.tables import read_table
from tests.helpers import assert_arrow_tables_equal, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import (
    CONFLICTING_COLUMNS,
    kept_bytes,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_bpe import load_reference_encoder

EDGE_CASE_ROWS = {
    "documents": [{"doc_id": -2}, {"doc_id": -1, "text": "", "source": ""}],
    "labels": [{"doc_id": -2, "quality": 0, "toxic": 0}, {"doc_id": -1}],
    "embeddings": [
        {"vec_id": -20},
        *({"vec_id": n, "embedding": [x] * 64} for n, x in ((-40, 0.0), (-60, None))),
    ],
    "pages": [{"page_id": -1}, *({"page_id": -n, "html": "é" * 50} for n in (2, 3, 4))],
}


@pytest.fixture(scope="module")
def data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, edge_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(edge_rows, table.schema), table]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(data):
    return dict(sorted(read_stored_rows(data, "documents", "doc_id", "text")))


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "top_grid_products",
        "archived_pages",
        "repeated_windows_removed",
    ],
)
def test_query_matches_reference_sql(spark, data, name):
    assert_arrow_tables_equal(
        getattr(queries, name)(spark, data).toArrow(),
        run_sql(data, getattr(queries_sql, name.upper())),
    )


def test_source_mix(spark, data, texts):
    rows = queries.source_mix(spark, data).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, len(words_of(text))) for doc_id, text in texts.items()
    ]
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sources = [*sorted(set(source_sizes) - {None}), None]
    targets = brute_force.compute_target_sizes(
        source_sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5)


def test_token_round_trip(spark, data, texts):
    encode, expected = load_reference_encoder(), []
    for doc_id, text in texts.items():
        token_ids = encode(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text or "")
        )
        expected.append((doc_id, len(token_ids), *digests, len(text or "")))
    assert sorted(queries.token_round_trip(spark, data).collect()) == expected


def test_near_duplicate_groups(spark, data, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = brute_force.components(fingerprints.values())
    min_doc_ids = {
        value: min(n for n in fingerprints if fingerprints[n] in group)
        for value, group in groups.items()
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[value])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.near_duplicate_groups(spark, data).collect()) == expected


def test_repeated_bytes_removed(spark, data, texts):
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            (b"\0" + mask).count(b"\0\1"),
            sha256(kept_bytes(text, mask)).hexdigest(),
        )
        for (doc_id, text), mask in zip(
            texts.items(),
            brute_force.duplicate_byte_masks(texts.values(), 400),
            strict=True,
        )
    ]
    assert sorted(queries.repeated_bytes_removed(spark, data).collect()) == expected


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_accuracy_on_held_out_labels(spark, large_data, query, label, rare):
    held_out_df = (
        query(spark, large_data)
        .filter("held_out")
        .join(read_table(spark, large_data, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        (row[label] == rare, row.predicted == rare) for row in held_out_df.collect()
    )
    assert confusion_matrix[True, True] > 0.9 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, data, tmp_path, query):
    scores_df = query(spark, data)
    flip_exprs = [
        f"IF(held_out, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    ]
    flipped_df = (
        read_table(spark, data, "labels")
        .join(scores_df, "doc_id")
        .selectExpr("doc_id", *flip_exprs)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(scores_df.collect())


def test_each_stage_transforms_previous_stage_output(spark, data):
    base_df = read_table(spark, data, "documents")
    missing_id_df = base_df.filter("doc_id = 11").drop("doc_id")
    duplicates_df = base_df.filter("doc_id BETWEEN 0 AND 9").unionByName(
        missing_id_df, allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(base_df.unionByName(duplicates_df)).selectExpr(
        "*", "'mine' AS score", "'mine' AS n_words"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = save_step(stage(spark, docs_df, data), name)
        stage_outputs.append(
            sorted(docs_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
        )
    filtered, deduplicated, trimmed, mixed, tokenized = stage_outputs

    labels = {
        doc_id: label
        for doc_id, label in read_stored_rows(data, "labels", "doc_id", "quality")
        if label is not None
    }
    retained_ids = {row.doc_id for row in filtered}
    assert (
        sum((doc_id in retained_ids) != label for doc_id, label in labels.items()) <= 2
    )

    fingerprints = [brute_force.simhash(row.text) for row in filtered]
    groups = brute_force.components(fingerprints)
    assert deduplicated == [
        row
        for i, row in enumerate(filtered)
        if groups[fingerprints[i]].isdisjoint(fingerprints[:i])
    ]

    remaining_words = zip(
        deduplicated,
        brute_force.deduplicate_word_spans([row.text for row in deduplicated], 20),
        strict=True,
    )
    expected = [
        (row.doc_id, words) for row, words in remaining_words if words or not row.text
    ]
    assert [(row.doc_id, words_of(row.text)) for row in trimmed] == expected

    n_before, n_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert (
        abs(n_after - n_before) <= 11
        and max(Counter(row.doc_id for row in mixed).values()) == 3
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert {
        row[name]
        for row in mixed
        for name in [*CONFLICTING_COLUMNS, "score", "n_words"]
    } == {"mine"}

    encode = load_reference_encoder()
    expected = sorted((row.doc_id, encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.token_ids) for row in tokenized) == expected
    assert all(row.round_trips for row in tokenized)


def test_pipeline_handles_empty_tables(spark, data, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
