"""Check that results hold under large-corpus conditions: no broadcast joins and different input partitioning."""

import pytest

import corpus_pipeline
from fundtrail.llm import queries
from fundtrail.scaling import bounded
from fundtrail.session import temporary_settings
from fundtrail.sources.tables import read_table, table_path
from tests.compare import assert_same_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="module")
def small_folder(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def scattered_folder(spark, small_folder, tmp_path_factory) -> str:
    """Return a directory with the `small_folder` corpus tables repartitioned into multiple files."""
    folder = str(tmp_path_factory.mktemp("scattered"))
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_folder, name).repartition(7).write.parquet(
            table_path(folder, name)
        )
    return folder


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passage_removal,
        queries.secret_spans,
        queries.token_length_histogram,
        corpus_pipeline.run,
    ],
)
def test_repartitioning_and_shuffle_joins_preserve_results(
    spark, small_folder, scattered_folder, monkeypatch, query
):
    expected = [tuple(row) for row in query(spark, small_folder).collect()]
    assert expected
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", -1)
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(query(spark, scattered_folder), expected)
