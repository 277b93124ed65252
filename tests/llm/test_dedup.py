"""Tests for the three deduplication operators against brute-force reference implementations."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitgrade.llm import covering, simhash, substring_dedup, suffix_dedup
from fitgrade.llm.suffix_array import build_plcp_array, build_suffix_array
from fitgrade.operators.components import connected_components
from tests.helpers import session_settings
from tests.llm import brute_force
from tests.llm.brute_force import (
    CONFLICTING_COLUMNS,
    create_df,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "two\vwords",
    "no break É é 😀 \0 x",
]


@settings(max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abaab"])).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion():
    previous, data = b"a", b"ab"
    while len(data) < 4000:
        previous, data = data, data + previous
    data += prose(1, 1000, vocabulary=30).encode()
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def assert_byte_dedup_matches_reference(spark, texts, **options):
    result = suffix_dedup.remove_repeated_bytes(
        create_df(spark, enumerate(texts)), **options
    )
    duplicate_masks = brute_force.duplicate_byte_masks(
        texts, options.get("length", 400)
    )
    assert result.count() == len(texts)
    for row in result.collect():
        mask = duplicate_masks[row.doc_id]
        assert row.kept_bytes == brute_force.kept_bytes(row.text, mask)
        assert (row.n_bytes, row.n_removed) == (len(mask), sum(mask))
        assert len(row.removed_spans) == (b"\0" + mask).count(b"\0\1")
        assert all(all(mask[span.start : span.stop]) for span in row.removed_spans)


def test_byte_dedup_removes_all_occurrences(spark):
    passage = prose(0, 100)[:400]
    below_threshold = prose(1, 100)[:399]
    long_text = prose(2, 60_000)
    text_to_split = prose(3, 100)[:500]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{a}{passage}{b}" for a, b in ("<>", "[]")),
        *(f"{a}{below_threshold}{b}" for a, b in ("<>", "[]")),
        *("x" * 400, "y" * 401, "é" * 3000, "abc" * 134, "def" * 135),
        *(text_to_split, text_to_split[:250], text_to_split[250:]),
        *(long_text, long_text[130_800:131_700]),
    ]
    assert_byte_dedup_matches_reference(spark, texts)


@pytest.mark.parametrize(
    ("length", "broadcast_limit"), [(1, "10m"), (12, -1), (80, "10m")]
)
def test_sharding_skewed_minimizers_preserves_matches(spark, length, broadcast_limit):
    shared_text = prose(0, 40)
    texts = [
        f"{prose(n, n % 9, 12)} {shared_text[: 60 + n]} {prose(-n, n % 7, 12)}"
        for n in range(150)
    ] + [shared_text] * 20
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_byte_dedup_matches_reference(
            spark, [*texts, "ab" * 300, "Q"], length=length, shard_bytes=16 * length
        )


@pytest.mark.parametrize("period", range(1, 70))
def test_difference_cover_generates_all_residues(period):
    cover = substring_dedup.difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


def assert_word_dedup_matches_reference(spark, texts, **options):
    result = substring_dedup.remove_repeated_windows(
        create_df(spark, enumerate(texts)), **options
    )
    rows = sorted(result.collect())
    assert [
        brute_force.words_of(row.text) for row in rows
    ] == brute_force.deduplicate_word_spans(texts, options.get("window", 20))
    for row, text in zip(rows, texts, strict=True):
        assert (
            row.n_words
            == len(brute_force.words_of(text))
            == len(brute_force.words_of(row.text)) + row.n_removed
        )
        assert row.n_removed or row.text == text


def test_word_dedup_finds_duplicates_at_all_offset_pairs(spark):
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(13 * 13):
        passage = prose(seed, 20 - seed % 5 // 4)
        texts += [
            f"{prose(-seed - 1, seed // 13)} {passage}",
            f"{prose(999 + seed, seed % 13)}\n{passage} end",
        ]
    long_text = prose("long", 40_000)
    assert_word_dedup_matches_reference(
        spark,
        [
            *texts,
            "a " * 20,
            "b " * 21,
            "c d " * 500,
            long_text,
            long_text[99_000:99_500],
        ],
    )


@pytest.mark.parametrize(("window", "period"), [(1, 1), (4, 4), (6, None), (30, 25)])
def test_word_dedup_supports_custom_window_sizes(spark, window, period):
    texts = [prose(n % 40, 10 + n, vocabulary=3) for n in range(60)]
    assert_word_dedup_matches_reference(spark, texts, window=window, period=period)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_word_dedup_keeps_first_occurrence_regardless_of_batch_size(spark, batch_rows):
    words = prose(0, 200).split()
    near_duplicates = [
        " ".join([*words[n % 30 : 3 * n], f"edit{n}", *words[3 * n + 1 : 200 - n]])
        for n in range(50, 0, -1)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *near_duplicates[:5],
        " ".join(words * 2),
    ]
    rows = [*enumerate(texts[:-1]), (None, texts[-1])]
    expected = {
        doc_id: kept_words
        for (doc_id, _), kept_words in zip(
            rows, brute_force.deduplicate_word_spans(texts, 20), strict=True
        )
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result = substring_dedup.remove_repeated_windows(
            create_df(spark, rows[::-1] + rows[::4])
        ).collect()
    assert len(result) == len(rows + rows[::4])
    assert all(brute_force.words_of(row.text) == expected[row.doc_id] for row in result)


def test_word_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\n\ny a\tb  c\nz ", "p\na b c\n", "a b c"]
    result = substring_dedup.remove_repeated_windows(
        create_df(spark, enumerate(texts)), window=3
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (0, "a b c"),
        (1, " x\n\ny z "),
        (2, "p"),
        (3, ""),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    first_text = prose(1, 100)
    second_text = prose(2, 100)
    documents = create_df(
        spark,
        [
            (None, first_text),
            (7, first_text),
            (7, first_text),
            (8, second_text),
            (8, second_text),
            (8, None),
        ],
    )
    word_dedup_df = substring_dedup.remove_repeated_windows(documents)
    assert collect_sorted_rows(word_dedup_df, "doc_id", "n_removed") == [
        (7, 0),
        (7, 0),
        (8, 0),
        (8, 0),
        (8, 0),
        (None, 100),
    ]
    byte_dedup_df = suffix_dedup.remove_repeated_bytes(documents)
    n_removed = len(first_text)
    assert collect_sorted_rows(byte_dedup_df, "doc_id", "n_removed") == [
        (7, n_removed),
        (7, n_removed),
        (8, 0),
        (8, 0),
        (8, 0),
        (None, n_removed),
    ]
    groups = simhash.near_duplicate_groups(documents)
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (7, 7),
        (7, 7),
        (8, 8),
        (8, 8),
        (8, 8),
        (None, 7),
    ]
    assert collect_sorted_rows(simhash.drop_near_duplicates(documents)) == sort_rows(
        [(7, first_text), (8, second_text), (8, None)]
    )


@pytest.mark.parametrize(
    "operator",
    [
        suffix_dedup.remove_repeated_bytes,
        substring_dedup.remove_repeated_windows,
        simhash.drop_near_duplicates,
    ],
)
def test_preserves_extra_columns_and_handles_empty_input(spark, operator):
    schema = "doc_id int, text string, N_Removed string"
    documents = with_conflicting_columns(
        create_df(spark, [(1, prose(1, 100), "old")], schema)
    )
    result = operator(documents)
    assert [result.first()[name] for name in CONFLICTING_COLUMNS] == ["mine"] * len(
        CONFLICTING_COLUMNS
    )
    assert [name.lower() for name in result.columns].count("n_removed") == 1
    empty_result = operator(documents.limit(0))
    assert (empty_result.columns, empty_result.count()) == (result.columns, 0)


def test_golay_code_is_perfect():
    codewords = covering.golay_codewords()
    assert len(set(codewords.tolist())) == 4096
    assert np.bitwise_count(codewords[1:]).min() == 2 * covering.COVERING_RADIUS + 1


@pytest.mark.parametrize("n_blocks", [1, 2])
def test_similar_fingerprints_collide_in_a_primary_bucket(n_blocks):
    rng = random.Random(n_blocks)
    for flipped_bits in rng.sample(list(combinations(range(50), 3)), 300):
        fingerprint = rng.getrandbits(63)
        row_indices, anchors, is_primary = covering.generate_probes(
            np.array(
                [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)]
            ),
            3,
            n_blocks,
        )
        first_primary, second_primary = anchors[is_primary]
        assert (
            first_primary in anchors[row_indices == 1]
            or second_primary in anchors[row_indices == 0]
        )


@pytest.mark.parametrize(
    ("max_distance", "code_blocks", "tile_size"),
    [(3, 1, 10_000), (3, 2, 50), (5, 1, 30)],
)
def test_fingerprint_components_match_brute_force(
    spark, max_distance, code_blocks, tile_size
):
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    values = sorted({value - 2**63 for value in values})
    fingerprints = create_df(spark, zip(values), "fingerprint long")
    edges = simhash.build_fingerprint_edges(
        fingerprints, max_distance, code_blocks, tile_size
    )
    expected = {
        value: min(group)
        for value, group in brute_force.components(values, max_distance).items()
    }
    assert dict(connected_components(edges).collect()) == {
        a: b for a, b in expected.items() if a != b
    }


def test_simhash_groups_and_drops_near_duplicates(spark):
    base_text = prose(0, 3000)
    near_duplicates = [
        base_text.upper(),
        *(f"{base_text} {prose(n, 4 * n)}" for n in range(1, 25)),
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, prose(1, 50_000), "a b c " * 9]
    fingerprints = [brute_force.simhash(text) for text in texts]
    groups = brute_force.components(fingerprints)
    component_ids = [
        min(map(fingerprints.index, groups[value])) for value in fingerprints
    ]
    result = sorted(
        simhash.near_duplicate_groups(create_df(spark, enumerate(texts))).collect()
    )
    assert [(row.fingerprint % 2**64, row.component_id) for row in result] == list(
        zip(fingerprints, component_ids)
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    deduplicated_rows = simhash.drop_near_duplicates(
        create_df(spark, enumerate(texts))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(set(component_ids))
