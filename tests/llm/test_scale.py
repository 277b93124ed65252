"""Test the scalability of the corpus operators: skew, shuffle volume, query plans and shared storage."""

import re
from functools import partial

from pyspark.sql import functions as F

from fitgrade.llm import mixing, simhash, substring_dedup
from fitgrade.llm.documents import select_keyed_texts
from fitgrade.llm.execution import save_step
from fitgrade.llm.repeats import find_duplicate_spans
from fitgrade.sources.scratch import get_shared_folder
from tests.helpers import counting_work, session_settings
from tests.llm.brute_force import create_df, prose


def test_frequent_phrase_does_not_skew_partitions(spark):
    texts_df = select_keyed_texts(
        create_df(spark, enumerate(["the same"] * 3000))
    ).withColumn("start", F.lit(0).cast("bigint"))
    find_anchors = partial(substring_dedup.anchors, window=2, period=1, cover=[0])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        duplicates_df = find_duplicate_spans(
            texts_df, find_anchors, 1, spare_first=True
        )
        partition_sizes = [
            row["count"]
            for row in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2999 and max(partition_sizes) < 600


def test_window_dedup_limits_shuffle_volume_for_near_duplicates(spark):
    texts = [f"{prose(-i - 1, 13)} {prose(i % 10, 500)}" for i in range(100)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        with counting_work(spark) as metrics:
            rows = substring_dedup.remove_repeated_windows(
                create_df(spark, enumerate(texts))
            ).collect()
    assert sum(row.n_removed >= 500 for row in rows) == 90
    assert metrics["rows_shuffled"] < 0.55 * sum(row.n_words for row in rows)


def test_edge_count_is_linear_in_number_of_near_duplicates(spark):
    fingerprints = [1 << a | 1 << b for a in range(23, 63) for b in range(23, a + 1)]
    edges_df = simhash.build_fingerprint_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"), 3, 1, 16_384
    )
    assert edges_df.count() == len(fingerprints) - 1


def test_mixing_runs_no_python_on_executors(spark, capsys, monkeypatch):
    def explain_and_save(df, purpose):
        df.explain()
        return save_step(df, purpose)

    monkeypatch.setattr(mixing, "save_step", explain_and_save)
    docs_df = create_df(
        spark, [(1, "a", "x y")], "doc_id long, source string, text string"
    )
    mixing.mix_documents(
        docs_df, mixing.assign_round_robin_weights(docs_df, (1,))
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )


def test_save_step_writes_to_shared_folder_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    saved_df = save_step(spark.range(10).repartition(3), "step")
    assert all(
        get_shared_folder(spark).removeprefix("file://") in path
        for path in saved_df.inputFiles()
    )
    assert (saved_df.count(), spark.conf.getAll) == (10, original_conf)
