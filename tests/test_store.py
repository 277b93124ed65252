"""Test the table store and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fitgrade import Store
from fitgrade.session import run_concurrently
from fitgrade.sources import files
from fitgrade.sources.scratch import materialize, scratch_scope, get_shared_folder
from fitgrade.sources.tables import (
    SCORE_TABLE,
    VEHICLE_TABLE,
    read_table,
    create_small_dataframe,
)
from tests.helpers import assert_rows_equal, create_table_df


def scores(spark, *rows):
    return create_table_df(spark, SCORE_TABLE, *rows)


def read_stored_scores(store):
    return store.read(SCORE_TABLE).select("vehicle_id", "equipment_score")


def test_missing_table(store, tmp_path):
    assert not store.has(SCORE_TABLE)
    assert store.read_or_empty(SCORE_TABLE).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read(SCORE_TABLE)
    with pytest.raises(FileNotFoundError):
        store.copy_from(tmp_path, SCORE_TABLE)


def test_replace_can_read_from_target_table(spark, store):
    store.replace(SCORE_TABLE, scores(spark, (1, 1.0), (2, 2.0)))
    assert (
        store.replace(
            SCORE_TABLE, store.read(SCORE_TABLE).filter("vehicle_id = 2")
        ).n_rows
        == 1
    )
    assert_rows_equal(read_stored_scores(store), [(2, 2.0)])
    assert [Path(path).name for path in store.superseded(SCORE_TABLE)] == [
        "000001-replace"
    ]


def test_drop_clears_rows_and_tags(spark, store):
    store.append(SCORE_TABLE, scores(spark, (1, 1.0)), "march")
    store.drop(SCORE_TABLE, VEHICLE_TABLE)
    assert not store.has(SCORE_TABLE)
    store.append(SCORE_TABLE, scores(spark, (2, 2.0)), "march")
    assert_rows_equal(read_stored_scores(store), [(2, 2.0)])


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(SCORE_TABLE, scores(spark, (1, 1.0)))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "IF(id = 3, raise_error('lost'), id) AS vehicle_id"
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(SCORE_TABLE, failing_df)
    assert_rows_equal(read_stored_scores(store), [(1, 1.0)])
    store.append(SCORE_TABLE, scores(spark, (2, 2.0)))
    assert_rows_equal(read_stored_scores(store), [(1, 1.0), (2, 2.0)])


def test_tagged_append_is_idempotent_until_table_is_replaced(spark, store):
    scores_df = scores(spark, (1, 1.0))
    assert store.append(SCORE_TABLE, scores_df, "march").n_rows == 1
    store.compact(SCORE_TABLE)
    assert store.append(SCORE_TABLE, scores_df, "march").n_rows == 0
    assert_rows_equal(read_stored_scores(store), [(1, 1.0)])
    store.replace(SCORE_TABLE, scores_df.limit(0))
    assert store.append(SCORE_TABLE, scores_df, "march").n_rows == 1
    with pytest.raises(ValueError, match="tag"):
        store.append(SCORE_TABLE, scores_df, "../elsewhere")


@pytest.mark.parametrize(
    ("compact_after", "compact_share"), [(2, 0.25), (2, 1.0), (1, 1.0), (32, 0.25)]
)
def test_upserts_and_appends_apply_in_order(
    spark, tmp_path, compact_after, compact_share
):
    store = Store(
        spark, tmp_path / "odd [name], {really}", compact_after, compact_share
    )
    delete_condition = F.col("equipment_score") < 0
    store.replace(SCORE_TABLE, scores(spark, (1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)))
    store.upsert(
        SCORE_TABLE,
        scores(spark, (1, 0.5), (2, -1.0), (3, -1.0), (5, 0.5)),
        delete_condition,
    )
    store.upsert(
        SCORE_TABLE, scores(spark, (1, -1.0), (2, 2.0), (6, None)), delete_condition
    )
    store.append(SCORE_TABLE, scores(spark, (3, 0.0)))
    assert_rows_equal(
        read_stored_scores(store), [(2, 2.0), (3, 0.0), (4, 1.0), (5, 0.5), (6, None)]
    )
    matched_df = store.read(SCORE_TABLE, matching=spark.range(4).toDF("vehicle_id"))
    assert_rows_equal(
        matched_df.select("vehicle_id", "equipment_score"), [(2, 2.0), (3, 0.0)]
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    store = Store(spark, tmp_path, compact_after=2)
    store.replace(
        SCORE_TABLE,
        spark.range(50_000).selectExpr(
            "id AS vehicle_id", "sin(id) AS equipment_score"
        ),
    )
    for batch_id in (1, 2, 3, 4, 3):
        store.upsert(
            SCORE_TABLE, scores(spark, (7, float(batch_id))), tag=f"batch-{batch_id}"
        )
    assert "000001-replace" not in [
        Path(path).name for path in store.superseded(SCORE_TABLE)
    ]
    assert len(store.superseded(SCORE_TABLE)) == 4
    assert_rows_equal(read_stored_scores(store).filter("vehicle_id = 7"), [(7, 4.0)])


def test_rows_stay_deleted_until_reinserted(spark, store):
    store.replace(SCORE_TABLE, scores(spark, (1, 1.0), (2, 1.0), (3, 1.0)))
    store.delete(SCORE_TABLE, spark.range(3).toDF("vehicle_id"))
    store.append(SCORE_TABLE, scores(spark, (2, 2.0)))
    assert_rows_equal(read_stored_scores(store), [(2, 2.0), (3, 1.0)])


def test_copied_table_supports_schema_evolution_without_modifying_source(
    spark, store, tmp_path
):
    create_small_dataframe(spark, [[1]], "vehicle_id bigint").write.parquet(
        str(tmp_path / "vehicles.parquet")
    )
    store.copy_from(tmp_path, VEHICLE_TABLE)
    store.append(
        VEHICLE_TABLE,
        create_small_dataframe(spark, [(2, "a")], "vehicle_id bigint, make string"),
    )
    store.append(
        VEHICLE_TABLE,
        create_small_dataframe(spark, [(3, 4)], "vehicle_id bigint, doors bigint"),
    )
    assert_rows_equal(
        Store(spark, store.root).read(VEHICLE_TABLE),
        [(1, None, None), (2, "a", None), (3, None, 4)],
    )
    assert_rows_equal(read_table(spark, tmp_path, VEHICLE_TABLE), [(1,)])


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths
    assert all(
        get_shared_folder(spark).removeprefix("file://") in path for path in paths
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        (scoped_paths,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside").inputFiles()
        )
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert unscoped_df.count() == 3


def test_cluster_requires_configured_shared_folder():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert get_shared_folder(make_fake_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
