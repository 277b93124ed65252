"""Test row numbering, skewed joins and connected components across multiple partitions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fitgrade.operators.components import connected_components
from fitgrade.operators.correlation import rating_deltas_by_equipment_change
from fitgrade.operators.joins import lookup_join, prefilter, semi_join, within_ranges
from fitgrade.operators.numbering import add_row_numbers
from fitgrade.operators.pairs import filter_uncached_pairs
from fitgrade.sizing import (
    fits_broadcast,
    repartition_for_parallelism,
    estimate_partition_count,
    get_shuffle_partitions,
)
from fitgrade.sources.tables import create_small_dataframe
from tests.helpers import assert_rows_equal, collect_rows, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_row_numbers_are_contiguous_regardless_of_keys_and_partitioning(
    spark, n_partitions
):
    keys = [-(2**62), *random.Random(1).sample(range(5000), 500), 2**62]
    df = create_small_dataframe(
        spark, [[key] for key in keys], "key bigint"
    ).repartition(n_partitions)
    with session_settings(spark, NO_COALESCE_CONF):
        numbered = add_row_numbers(df, ["key"], "number")
    expected = list(enumerate(sorted(keys)))
    assert len(numbered.rows.inputFiles()) > 1
    assert numbered.n_rows == len(keys)
    assert sorted(collect_rows(numbered.rows)) == expected
    for start, stop in [
        (0, 1),
        (30, 400),
        (numbered.firsts[1], numbered.firsts[2]),
        (490, 9999),
    ]:
        assert (
            sorted(collect_rows(numbered.between(start, stop))) == expected[start:stop]
        )


def test_row_numbering_handles_empty_input(spark):
    numbered = add_row_numbers(spark.range(0), ["id"], "number")
    assert (numbered.rows.columns, numbered.rows.count(), numbered.n_rows) == (
        ["number", "id"],
        0,
        0,
    )


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not fits_broadcast(spark.range(10))


def test_only_medium_tables_are_repartitioned_for_parallelism(spark):
    small_df, medium_df, large_df = (
        spark.range(0, n_rows, 1, 1) for n_rows in (10, 10**5, 10**13)
    )
    assert repartition_for_parallelism(small_df) is small_df
    assert repartition_for_parallelism(large_df) is large_df
    assert (
        repartition_for_parallelism(medium_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def compute_synthetic_upgrades(spark, n_vehicles):
    """Compute rating deltas for model lines with two vehicles per year, yearly levels 0, 1, 0 and ratings 1, 2, 5."""
    ids_df = spark.range(n_vehicles).selectExpr(
        "id AS vehicle_id", "id DIV 6 AS line", "id % 3 AS age"
    )
    model_line_exprs = ["STRING(line % 7) AS make", "STRING(line DIV 7) AS model"]
    vehicles_df = ids_df.selectExpr(
        "vehicle_id",
        *model_line_exprs,
        "2011 + age AS model_yr",
        "1D + age * age AS overall_stars",
    )
    levels_df = ids_df.selectExpr(
        "vehicle_id", "IF(line % 2 = 0, 'abs', 'adl') AS feature", "age % 2 AS level"
    )
    return rating_deltas_by_equipment_change(vehicles_df, levels_df)


def test_upgrade_shuffle_partitions_scale_with_vehicle_count(spark, capsys):
    def get_min_shuffle_partitions(n_vehicles):
        compute_synthetic_upgrades(spark, n_vehicles).explain()
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(.*(?:vehicle_id|model)#.*, (\d+)\)",
            capsys.readouterr().out,
        )
        return min(map(int, partition_counts))

    assert get_min_shuffle_partitions(10**10) == pytest.approx(
        10 * get_min_shuffle_partitions(10**9), rel=0.01
    )


@pytest.mark.parametrize("chosen", [{}, NO_BROADCAST_CONF])
def test_upgrades_match_with_and_without_broadcast_join(spark, chosen):
    expected_deltas = [("raised", 50, 1.0), ("lowered", 50, 3.0)]
    with session_settings(spark, chosen):
        assert_rows_equal(
            compute_synthetic_upgrades(spark, 600),
            [
                (feature, *delta)
                for feature in ("abs", "adl")
                for delta in expected_deltas
            ],
        )


def test_unknown_source_size_falls_back_to_session_shuffle_partitions(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert estimate_partition_count(
        spark.range(10), unknown_size_df
    ) == get_shuffle_partitions(spark)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_hot_key_without_changing_result(spark, how):
    skewed_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 6000, 3).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, NO_COALESCE_CONF | NO_BROADCAST_CONF):
        joined_rows = (
            lookup_join(skewed_df, lookup_df, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_rows_equal(
        [row[:3] for row in joined_rows],
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )
    partition_ids = [row.task for row in joined_rows if row.key == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_semi_join_returns_all_matches_without_broadcast(spark):
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-70_000, 70_000, 7)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert sorted(collect_rows(semi_join(df, keys_df))) == [
            (key,) for key in range(-49_994, 50_000, 7)
        ]


@pytest.mark.parametrize("chosen", [{}, NO_BROADCAST_CONF])
def test_prefilter_keeps_all_matches_without_shuffling_rows(spark, chosen):
    df = spark.range(0, 70_000, numPartitions=5).withColumn(
        "task", F.spark_partition_id()
    )
    with session_settings(spark, chosen):
        filtered_rows = (
            prefilter(df, spark.range(0, 70_000, 7))
            .withColumn("task_after", F.spark_partition_id())
            .collect()
        )
    assert {row.id for row in filtered_rows} >= set(range(0, 70_000, 7)) and len(
        filtered_rows
    ) < 10_100
    assert all(row.task == row.task_after for row in filtered_rows)


def test_range_filter_matches_all_keys_with_few_false_positives(spark):
    keys = [-(2**63), 5, 9, 2**62, None]
    df = create_small_dataframe(
        spark, [[value] for value in [*keys, 4, 7, 10, 2**61]], "id bigint"
    )
    filtered_df = df.filter(
        within_ranges(
            create_small_dataframe(spark, [[key] for key in keys], "id bigint"), "id"
        )
    )
    assert sorted(collect_rows(filtered_df)) == [
        (-(2**63),),
        (5,),
        (7,),
        (9,),
        (2**62,),
    ]


def test_filter_uncached_pairs_handles_cache_too_large_to_broadcast(spark):
    labels_df = spark.range(0, 100_000, 2).selectExpr(
        "'abs' AS feature", "STRING(id) AS raw_value"
    )
    pairs_df = create_small_dataframe(
        spark,
        [("abs", "4"), ("abs", "5"), ("adl", "4")],
        "feature string, raw_value string",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert_rows_equal(
            filter_uncached_pairs(pairs_df, labels_df), [("abs", "5"), ("adl", "4")]
        )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 1000)
    chain, star = nodes[:400], nodes[400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        (chain[1], chain[0]),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(group))
            for group in (chain, star)
            for node in group
            if node != min(group)
        ],
    )
