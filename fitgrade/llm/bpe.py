"""Byte-level BPE: encode Arrow batches with the ``tokenizers`` library and decode with a byte lookup table.

The library operates on characters, so each byte of a text or token is mapped to a printable character. Since most
words in a corpus are repeats, each task splits its texts at guaranteed pre-tokenizer boundaries and caches the
token ids of each distinct chunk.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from fitgrade.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    lengths_to_offsets,
    chunk_slices,
)
from fitgrade.llm.documents import pack_columns, unpack_columns
from fitgrade.llm.execution import use_small_batches

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# A task clears its cache once the cached chunks exceed this many bytes.
_MEMO_BYTES = 6 << 20
_BYTES_AT_ONCE = 2 << 20
_CHUNKS_PER_CALL = 256

# UTF-8 lead bytes of whitespace characters.
_SPACE_LEADS = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(unused))
        for byte in range(256)
    ]


class Vocabulary:
    """A byte-level BPE model without special tokens, built from token ranks that also serve as token ids.

    Attributes:
        tokenizer: Splits on contractions and runs of letters, digits, symbols and whitespace, then applies merges.
        token_bytes: Bytes by token id. Unused ids map to U+FFFD, as does a final entry for out-of-range ids.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        byte_to_char = bytes_to_unicode()

        def to_unicode(token: bytes) -> str:
            return token.decode("latin-1").translate(byte_to_char)

        token_parts = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (to_unicode(parts[0]), to_unicode(parts[1]))
            for parts in token_parts
            if len(parts) == 2
        ]
        ids = {to_unicode(token): rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_to_char)
        }
        tokens = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in ids.items()
        }
        self.token_bytes = pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)]
        )

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> Vocabulary:
        """Load one Base64 token and rank per line; defaults to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the two parts of a token's final BPE merge; more if the token is unreachable, one for a single byte."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merges = [
            (ranks[pair], i)
            for i in range(len(parts) - 1)
            if (pair := parts[i] + parts[i + 1]) in ranks
        ]
        if not merges:
            break
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding ``token_ids`` and ``n_tokens``.

    With ``offsets``, ``token_starts`` and ``token_ends`` give each token's half-open span in characters. If a
    character's bytes are split across tokens, each token spans the whole character. With ``decoded``, the ids are
    also decoded as in :func:`decode`, in the same Python worker, to avoid a second worker for a round trip.

    Null or empty text yields no tokens, special token strings are treated as ordinary text, and invalid UTF-8 is
    replaced with U+FFFD. Rows are encoded independently, so duplicate rows and ids have no effect. Other columns
    pass through unless an added column has the same name. Empty input produces empty output.
    """
    use_small_batches(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        (vocabulary.tokenizer, vocabulary.token_bytes)
    )
    names = ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]

    @F.arrow_udf(", ".join([*(f"{name} array<int>" for name in names), "bytes binary"]))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, token_bytes = broadcast_vocab.value
        encoder = _CachingEncoder(tokenizer, token_bytes)
        for texts in batches:
            for batch_slice in chunk_slices(texts, _BYTES_AT_ONCE):
                ids = encoder.encode(texts[batch_slice])
                spans = encoder.spans(ids) if offsets else ()
                decoded_bytes = (
                    _concat_token_bytes(ids, token_bytes)
                    if decoded
                    else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [ids, *spans, decoded_bytes], [*names, "bytes"]
                )

    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    encoded_df = pack_columns(
        documents, encode_texts.asNondeterministic()(text).alias("tokens")
    )
    new_cols = {name: F.col("tokens")[name] for name in names} | (
        _decoded_columns("tokens.bytes") if decoded else {}
    )
    return unpack_columns(
        encoded_df,
        n_tokens=F.array_size(new_cols["token_ids"]).cast("bigint"),
        **new_cols,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, adding ``decoded_bytes`` and ``decoded_text``.

    Token bytes are concatenated first, so characters split across tokens decode correctly. A truncated character
    is preserved in the bytes and becomes U+FFFD in the text. Null or unknown ids become U+FFFD in both, and a null
    list is treated as empty. Other columns pass through unless an added column has the same name.
    """
    use_small_batches(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _concat_token_bytes(id_lists, broadcast_vocab.value)

    return unpack_columns(
        pack_columns(encoded_df, decode_ids("token_ids").alias("bytes")),
        **_decoded_columns("bytes"),
    )


def _concat_token_bytes(
    id_lists: pa.ListArray, token_bytes: pa.Array
) -> pa.BinaryArray:
    unk_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, token_offsets = flatten_binary_array(
        token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
    )
    return to_binary_array(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )


def _decoded_columns(bytes_col: str) -> dict[str, Column]:
    return {
        "decoded_bytes": F.col(bytes_col),
        "decoded_text": F.make_valid_utf8(F.col(bytes_col).cast("string")),
    }


def _build_safe_split_table() -> np.ndarray:
    """Build a mask of the byte pairs that the pre-tokenizer always splits, handling each side independently."""
    codes = np.arange(256)
    is_visible = (codes > ord(" ")) & (codes < 127)
    is_alphanumeric = np.array([bytes([code]).isalnum() for code in range(256)])
    is_space = np.array([bytes([code]).isspace() for code in range(256)])
    is_safe_split = np.outer(is_visible, is_space) | np.outer(
        is_alphanumeric, is_visible & ~is_alphanumeric
    )
    return is_safe_split.ravel()


class _CachingEncoder:
    """A per-task tokenizer wrapper that caches the token ids of recently seen chunks."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: pa.Array) -> None:
        self._tokenizer = tokenizer
        self._cuts = _build_safe_split_table()
        self._leads_space = np.isin(np.arange(256), list(_SPACE_LEADS))
        data, offsets = flatten_binary_array(token_bytes)
        is_char_start = (data & 0xC0) != 0x80
        self._n_bytes = np.diff(offsets)
        self._n_characters = np.add.reduceat(
            is_char_start, offsets[:-1], dtype=np.int32
        )
        self._continues_character = ~is_char_start[offsets[:-1]]
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = flatten_binary_array(texts)
        chunk_offsets = self._chunk_offsets(data, text_offsets)
        ids = self._chunk_ids(to_binary_array(data, chunk_offsets))
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def spans(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end character offsets within its text."""
        tokens = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        n_chars = self._n_characters[tokens]
        char_offsets = np.cumulative_sum(n_chars, dtype=np.int32, include_initial=True)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[offsets[:-1]], np.diff(offsets)
        )
        return to_list_array(
            ends - n_chars - self._continues_character[tokens], offsets
        ), to_list_array(ends, offsets)

    def _chunk_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # The pre-tokenizer always attaches the last space before a word to that word.
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~self._leads_space[data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes > _MEMO_BYTES:
            self._forget()
        n_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(self._chunks[n_cached:])]
        )
        return self._ids.take(dict_array.indices[n_cached:])

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        batches = batched(chunks.cast(pa.string()).to_pylist(), _CHUNKS_PER_CALL)
        encodings = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        ids = np.concatenate(
            [
                np.empty(0, np.int32),
                *(np.array(encoding.ids, np.int32) for encoding in encodings),
            ]
        )
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._n_bytes[ids]), flatten_binary_array(chunks)[1]
            ),
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
