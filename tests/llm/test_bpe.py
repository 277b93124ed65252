"""Tests for BPE encoding against tiktoken, and for encode/decode round trips."""

import base64
import os
import random
import sys
from pathlib import Path

import pytest
import tiktoken

from fitgrade.llm import bpe
from tests.helpers import session_settings
from tests.llm.brute_force import (
    CONFLICTING_COLUMNS,
    create_df,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Pre-tokenization regex for the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_reference_encoder(file_name=bpe.DEFAULT_RANK_FILE):
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def generate_edge_case_texts(count):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\v\f\x85\xa0 　\x1c\0'.,!-_0٣sdtTéà😀語́",
        "  ",
        "'ll",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file()


@pytest.mark.parametrize(
    "file_name", [bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, file_name, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 5000)
    vocabulary = bpe.Vocabulary.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        None,
        *generate_edge_case_texts(4000),
        prose(0, 100_000),
        "a" * 5000,
        " " * 999,
        "x's ".join(characters),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 200}):
        rows = bpe.decode(
            bpe.encode(create_df(spark, enumerate(texts)), vocabulary), vocabulary
        ).collect()
    reference_encoder = load_reference_encoder(file_name)
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == reference_encoder(row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded_bytes.decode() == row.decoded_text == (row.text or "")


def test_offsets_match_full_text_encoding(spark, vocabulary):
    documents = create_df(spark, enumerate(generate_edge_case_texts(500)))
    for row in bpe.encode(documents, vocabulary, offsets=True, decoded=True).collect():
        assert row.decoded_text == row.text
        assert (
            list(zip(row.token_starts, row.token_ends, strict=True))
            == vocabulary.tokenizer.encode(row.text).offsets
        )


def test_decode_replaces_partial_characters_and_unknown_ids(spark, vocabulary):
    first_id, second_id = load_reference_encoder()("😀")
    token_id_lists = [[first_id, second_id], [first_id], [10**6, -1, None], [], None]
    decoded = bpe.decode(
        create_df(spark, enumerate(token_id_lists), "n int, token_ids array<int>"),
        vocabulary,
    )
    assert collect_sorted_rows(decoded, "n", "decoded_text") == list(
        enumerate(["😀", "�", "�" * 3, "", ""])
    )
    assert decoded.filter("n = 1").first().decoded_bytes == "😀".encode()[:3]


def test_handles_duplicate_rows_extra_columns_invalid_utf8_and_empty_input(
    spark, vocabulary
):
    # Synthetic input: the byte 0xFF never occurs in valid UTF-8.
    invalid_utf8_df = create_df(
        spark, [(None, b"a\xff")] * 2, "doc_id long, text binary"
    ).selectExpr("doc_id", "STRING(text) AS text")
    documents = with_conflicting_columns(invalid_utf8_df).selectExpr(
        "*", "'old' AS n_tokens"
    )
    first_row, second_row = bpe.decode(
        bpe.encode(documents, vocabulary), vocabulary
    ).collect()
    assert (first_row.n_tokens, first_row.decoded_text) == (
        2,
        "a�",
    ) and first_row == second_row
    assert [first_row[name] for name in CONFLICTING_COLUMNS] == ["mine"] * len(
        CONFLICTING_COLUMNS
    )
    assert (
        bpe.decode(bpe.encode(documents.limit(0), vocabulary), vocabulary).collect()
        == []
    )
    assert (
        bpe.encode(create_df(spark, [(1, "")]), vocabulary, offsets=True)
        .first()
        .token_ends
        == []
    )
