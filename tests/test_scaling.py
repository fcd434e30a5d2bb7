"""Check that the skew-resistant operators return the same results as their single-task equivalents."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, spark_partition_id

from fundtrail import workspace
from fundtrail.scaling import bounded, hot_keys, slices
from fundtrail.scaling.components import connected_components
from fundtrail.scaling.slices import SortOrder, number_rows, select_rows_by_position
from fundtrail.session import temporary_settings
from tests.compare import assert_same_rows

ORDER = SortOrder(("word", "number", "id"), descending=("word",))


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame (half the rows share one key) with nulls and strings that need JSON escaping."""
    rng = Random(0)
    words = [None, "", 'a"b\\', "é", "\U0001d400", "Ａ", "line\nbreak"] * 13 + [
        f"w{n}" for n in range(90)
    ]
    records = [
        (rng.choice(["hot", rng.choice(words)]), rng.choice([None, -1, 0, 7]), n)
        for n in range(6_000)
    ]
    return workspace.materialize(
        spark.createDataFrame(records, "word string, number int, id int").repartition(
            8, "id"
        )
    )


def add_row_numbers_in_single_partition(df):
    return df.withColumn(
        "position", row_number().over(Window.orderBy(*ORDER.sort_columns()))
    )


@pytest.mark.parametrize("slice_rows", [slices.TARGET_SLICE_ROWS, 170])
def test_number_rows_matches_global_window(rows, monkeypatch, slice_rows):
    monkeypatch.setattr(slices, "TARGET_SLICE_ROWS", slice_rows)
    assert (
        number_rows(rows, ORDER).collect()
        == add_row_numbers_in_single_partition(rows).collect()
    )


def test_number_rows_distributes_hot_key_across_partitions(rows):
    partition_sizes = (
        number_rows(rows, ORDER)
        .groupBy(spark_partition_id())
        .agg(count("position"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < rows.count() / 5


@pytest.mark.parametrize(
    "spans",
    [[], [range(1, 2), range(740, 2_300), range(5_999, 7_000)], [range(6_001, 6_002)]],
)
def test_select_rows_by_position_returns_requested_ranges(rows, spans):
    expected = [
        row
        for row in add_row_numbers_in_single_partition(rows).collect()
        if any(row.position in span for span in spans)
    ]
    assert_same_rows(select_rows_by_position(rows, ORDER, spans), expected)


@pytest.mark.parametrize("hot_rows, max_hot_keys", [(10_000, 100), (100, 100), (1, 3)])
def test_group_aggregates_match_window_for_any_hot_key_count(
    rows, monkeypatch, hot_rows, max_hot_keys
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", max_hot_keys)
    result_df = hot_keys.with_group_aggregates(
        rows, "word", hot_keys.find_hot_keys(rows, "word", hot_rows), sum=F.sum("id")
    )
    assert_same_rows(
        result_df, rows.withColumn("sum", F.sum("id").over(Window.partitionBy("word")))
    )


def test_group_aggregates_keep_hot_key_distributed_across_partitions(spark, rows):
    force_shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, force_shuffle_conf):
        result_df = hot_keys.with_group_aggregates(
            rows, "word", hot_keys.find_hot_keys(rows, "word", 1_000), sum=F.sum("id")
        )
        partition_sizes = (
            result_df.groupBy(spark_partition_id()).agg(count("sum")).collect()
        )
    assert max(size for _, size in partition_sizes) < rows.count() / 5


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_connected_components_on_chain_star_and_random_graphs(spark, batch_rows):
    rng = Random(1)
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *((f"h{n}", "h5") for n in range(200)),
        ("\U0001d400", "Ａ"),
        ("", "é"),
    ]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result_df = connected_components(
            spark.createDataFrame(edges * 2, "a string, b string")
        )
        assert_same_rows(
            result_df,
            [
                (node, min(component))
                for node, component in components.items()
                if node != min(component)
            ],
        )


def test_large_table_is_not_broadcast(spark, rows, monkeypatch, capsys):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 100)
    for row_count, is_broadcast in ((100, True), (101, False)):
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            rows.join(
                bounded.broadcast_if_small(spark.range(row_count)), "id"
            ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(bounded.collect_bounded(spark.range(5), "years", 5)) == 5
    with pytest.raises(ValueError, match="more than 5 years"):
        bounded.collect_bounded(spark.range(6), "years", 5)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        workspace.new_scratch_path(spark, "store") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get(workspace.CHECKPOINT_SETTING, None)
        or workspace.get_shared_folder(spark)
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        workspace.get_shared_folder(spark)
