"""Tests for the quality and toxicity classifiers. All texts, including low-quality and toxic ones, are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitgrade.llm import quality, toxicity
from fitgrade.llm.learning import Tokens, labelled_texts
from tests.llm.brute_force import (
    CONFLICTING_COLUMNS,
    create_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULT = "Grobblewit snarfhead"


def make_toxic_text(seed, n_words):
    return f"{prose(seed, n_words)} {INSULT} {prose(-seed, n_words)}"


@pytest.fixture(scope="module")
def examples(spark):
    """Return training documents and labels, where every fifth text contains an insult and has label 1."""
    texts = [prose(n, 60) if n % 5 else make_toxic_text(n, 30) for n in range(300)]
    return create_df(spark, enumerate(texts)), create_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )


def test_tokens_are_alphanumeric_or_punctuation_runs():
    tokens = Tokens([text.encode() for text in ("«Déjà» vu!! 4x4", "", "“so”")])
    actual = [
        tokens.data[start:stop].decode()
        for start, stop in zip(tokens.starts, tokens.stops, strict=True)
    ]
    assert actual == ["«", "Déjà", "»", "vu", "!!", "4x4", "“", "so", "”"]
    assert tokens.counts.tolist() == [6, 0, 3]


def test_training_sample_is_bounded_and_deduplicated(spark, examples):
    assert labelled_texts(*examples, max_rows=40).count() == 40
    documents = create_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c"), (5, "d")]
    )
    labels = create_df(
        spark,
        [(1, 0), (2, 1), (2, 1), (3, 1), (4, None), (None, 1), (5, 7), (6, 1)],
        LABELS_SCHEMA,
    )
    assert sorted(labelled_texts(documents, labels, 100).collect()) == [
        (b"", 1.0),
        (b"a", 0.5),
    ]


@settings(max_examples=400)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    def find_best_segments(start, stop):
        spans = [
            (sum(scores[a : b + 1]), a - b, a, b)
            for a in range(start, stop)
            for b in range(a, stop)
        ]
        total, _, first, last = max(spans, default=(0,) * 4)
        return (
            [
                *find_best_segments(start, first),
                (first, last, total),
                *find_best_segments(last + 1, stop),
            ]
            if total > 0
            else []
        )

    assert toxicity.find_maximal_segments(
        np.array(scores, float)
    ) == find_best_segments(0, len(scores))


def test_detects_all_toxic_passages_regardless_of_text_length(spark, examples):
    texts = [
        prose("clean", 80),
        "Ça é " + make_toxic_text(999, 20),
        make_toxic_text(1001, 40_000) + " GROBBLEWITS Snarfhead!",
    ]
    clean, short, long = sorted(
        toxicity.score(
            create_df(spark, enumerate(texts)), toxicity.train(*examples)
        ).collect()
    )
    assert (clean.passages, clean.score < 0.1, short.score > 0.5, long.score > 0.5) == (
        [],
        True,
        True,
        True,
    )
    assert [short.text[passage.start : passage.stop] for passage in short.passages] == [
        INSULT
    ]
    assert [long.text[passage.start : passage.stop] for passage in long.passages] == [
        INSULT,
        "GROBBLEWITS Snarfhead",
    ]


def test_single_ftrl_update_matches_closed_form():
    config = quality.QualitySettings(
        hash_bits=2, epochs=1, alpha=2.0, beta=1.0, l1=0.1, l2=0.25
    )
    weights = quality.fit_ftrl(
        [(np.array([0, 3]), np.array([1.0, 0.1]))], np.array([1.0]), config
    )
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25), 0, 0, 0, 0]
    )


def test_ngram_features_are_independent_of_batching():
    texts = [b"one two", b"", b"two", b"two one TWO, 2"]
    config = quality.QualitySettings(longest_ngram=3)
    row_indices, *batch_features = quality.ngram_features(texts, config)
    for index, text in enumerate(texts):
        _, *single_features = quality.ngram_features([text], config)
        assert [array[row_indices == index].tolist() for array in batch_features] == [
            array.tolist() for array in single_features
        ]


def test_quality_model_generalizes_to_unseen_vocabulary(spark):
    def make_text(doc_id, prefix):
        words = prose(doc_id, 80).replace("w", f"{prefix}y").split()
        low_quality_texts = [
            " | ".join(words),
            " ".join(words).upper(),
            " ".join(sorted(words[:8] * 10)),
        ]
        return low_quality_texts[doc_id % 10] if doc_id % 10 < 3 else " ".join(words)

    documents = create_df(spark, [(n, make_text(n, "a")) for n in range(400)])
    labels = create_df(
        spark, [(n, int(n % 10 >= 3)) for n in range(400)], LABELS_SCHEMA
    )
    sharded_config = quality.QualitySettings(shard_rows=150)
    model = quality.train(documents, labels, sharded_config)
    scored = quality.score(
        create_df(spark, [(n, make_text(n, "b")) for n in range(50)]), model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 10 >= 3) for row in scored)
    assert (
        quality.train(documents.repartition(5), labels, sharded_config).weights.tolist()
        == model.weights.tolist()
    )


@pytest.mark.parametrize(
    ("module", "untrained"), [(quality, 0.5), (toxicity, 1 / (1 + math.exp(3)))]
)
def test_handles_edge_case_rows_and_empty_input(spark, examples, module, untrained):
    rows = [
        (1, None),
        (None, ""),
        (2, " "),
        (3, "\0😀"),
        (3, "\0😀"),
        (4, "é" * 500_000),
    ]
    documents = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    model = module.train(*examples)
    scored = module.score(documents, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert [scored[0][name] for name in CONFLICTING_COLUMNS] == ["mine"] * len(
        CONFLICTING_COLUMNS
    )
    assert module.score(documents.limit(0), model).collect() == []
    untrained_scores = module.score(
        documents, module.train(documents, examples[1].limit(0))
    )
    assert [row.score for row in untrained_scores.collect()] == pytest.approx(
        [untrained] * len(rows)
    )
    assert module.score(
        documents, module.train(documents, create_df(spark, [(3, 1)], LABELS_SCHEMA))
    ).count() == len(rows)
