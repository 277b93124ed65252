"""Convert raw documents into token ids for a filtered, deduplicated and weighted training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns and recompute ``n_chars`` when text is removed. See each stage's operator for how it
handles null and empty text, null and duplicate ids, extra columns and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitgrade.llm import bpe, mixing, quality, simhash, substring_dedup
from fitgrade.llm.documents import restore_columns, stash_columns
from fitgrade.llm.execution import save_step
from fitgrade.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS, training_labels
from fitgrade.session import build_session
from fitgrade.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' labels and drop documents that score below the threshold."""
    model = quality.train(docs, training_labels(spark, sf_dir, "quality"))
    return restore_columns(
        quality.score(stash_columns(docs), model).filter(
            F.col("score") >= QUALITY_THRESHOLD
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per connected component, linking SimHashes within Hamming distance 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of each repeated 20-word window, and drop documents that lose all their words."""
    deduped_df = substring_dedup.remove_repeated_windows(stash_columns(docs), window=20)
    return _recompute_n_chars(
        restore_columns(deduped_df.filter("n_removed = 0 OR n_removed < n_words"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by source weight up to the corpus word count. A document appears once per epoch, for at most 3 epochs."""
    return _recompute_n_chars(
        mixing.mix_documents(
            docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens``, ``token_ids`` and whether the tokens decode to the original text."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "source", "text"),
        bpe.Vocabulary.from_rank_file(),
        decoded=True,
    )
    round_trips = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
