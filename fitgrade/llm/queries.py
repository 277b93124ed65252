"""Entry points that run each corpus operator on a directory of Parquet tables, replacing long outputs with digests.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.llm import (
    bpe,
    mixing,
    quality,
    quantized_search,
    segment_search,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    warc,
)
from fitgrade.llm.words import normalize_whitespace, word_count
from fitgrade.sources.scratch import new_scratch_path
from fitgrade.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

_IS_QUERY = "vec_id % 20 = 0"
_NEIGHBOURS = 20
_GRID_STEPS = 64


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with round-robin source weights 5, 2, 1."""
    documents = read_table(spark, sf_dir, "documents")
    doc_sizes = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return quantized_search.nearest_neighbours(
        vectors.filter(_IS_QUERY), vectors, _NEIGHBOURS
    )


def top_grid_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the same search as :func:`nearest_embeddings` on integer vectors quantized as ``floor(64 * x)``."""
    quantized = segment_search.quantize_vector(F.col("embedding"), _GRID_STEPS)
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return segment_search.top_inner_products(
        vectors.filter(_IS_QUERY), vectors, _NEIGHBOURS
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and spanned character count."""
    return bpe.encode(
        _read_texts(spark, sf_dir),
        bpe.Vocabulary.from_rank_file(),
        offsets=True,
        decoded=True,
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0)).alias(
            "n_chars_spanned"
        ),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, sf_dir, "pages")), archive_dir
    )
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 3.
    """
    groups = simhash.near_duplicate_groups(_read_texts(spark, sf_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal counts and remaining-bytes digest."""
    return suffix_dedup.remove_repeated_bytes(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_windows_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove later copies of 20-word windows and return each document's word counts and remaining-words digest."""
    deduped = substring_dedup.remove_repeated_windows(_read_texts(spark, sf_dir))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train without the held-out labels and return each document's quality score (0 to 1) and pass/fail prediction."""
    texts = _read_texts(spark, sf_dir)
    model = quality.train(texts, training_labels(spark, sf_dir, "quality"))
    return quality.score(texts, model).select(*_prediction_columns(QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train without the held-out labels and return each document's toxicity probability and toxic passage count."""
    texts = _read_texts(spark, sf_dir)
    model = toxicity.train(texts, training_labels(spark, sf_dir, "toxic"))
    n_passages = F.array_size("passages").alias("n_passages")
    return toxicity.score(texts, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), n_passages
    )


def training_labels(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    """Read one label column as ``label``, excluding the 20% of ids held out for model evaluation."""
    return (
        read_table(spark, sf_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
