"""Scalability checks on the physical plan of every DataFrame that a query writes or returns."""

import re
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession

from fundtrail.jobs.report import write_report
from fundtrail.plans import extracts, forecasts, streams
from fundtrail.plans.catalog import discover_queries
from fundtrail.plans.settings import AS_OF
from fundtrail.session import temporary_settings
from fundtrail.sources.tables import read_ledger
from tests.builders import request, write_tables

UNCHECKED_MODULES = {forecasts.__name__, streams.__name__}
BATCH_QUERIES = sorted(
    name
    for name, query in discover_queries().items()
    if query.__module__ not in UNCHECKED_MODULES
)
FILE_QUERIES = {
    name
    for name, query in discover_queries().items()
    if query.__module__ == extracts.__name__
}
FILE_QUERIES -= {
    "clean_extract_rows",
    "conversion_loss_report",
    "program_code_diagnostic",
}
QUERIES_REQUIRING_PYTHON = FILE_QUERIES | {
    "extracts_to_dashboard",
    "load_year_files",
    "recipient_identity_groups",
}
QUERIES_REQUIRING_DESCRIPTIONS = {
    "transaction_details",
    "repeated_transactions",
    "award_explorer_pages",
    "award_grid_pages",
    "build_dashboard_report",
    "build_report_from_award_summaries",
    "extracts_to_dashboard",
    "ingest_transaction_extracts",
    "read_selected_years",
    "replace_refetched_years",
}


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_query_plans(
    spark: SparkSession, folder: str, query_names: Iterable[str]
) -> dict[str, str]:
    """Run the queries concurrently and return the physical plans of each query's writes and final result."""
    sc = spark.sparkContext
    df_class = type(spark.range(0))
    plans_by_query = defaultdict(list)
    get_writer = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans_by_query[sc.getLocalProperty("query")].append(get_formatted_plan(df))
        return df

    def run_query(name: str) -> None:
        sc.setLocalProperty("query", name)
        record_plan(discover_queries()[name](spark, folder))

    auto_broadcast_disabled = temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with (
        auto_broadcast_disabled
    ), pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            df_class, "write", property(lambda df: get_writer(record_plan(df)))
        )
        list(pool.map(run_query, query_names))
    return {
        name: "\n".join(query_plans) for name, query_plans in plans_by_query.items()
    }


@pytest.fixture(scope="module")
def plans(spark, data_root) -> dict[str, str]:
    return collect_query_plans(spark, f"{data_root}/sf0.001", BATCH_QUERIES)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_prunes_columns_and_avoids_python_udfs_cross_joins_and_file_content_sorts(
    plans, name
):
    plan = plans[name]
    assert not re.search("EvalPython|MapInPandas|CartesianProduct|NestedLoop", plan)
    assert ("MapInArrow" in plan) == (name in QUERIES_REQUIRING_PYTHON)
    assert bool(re.search("ReadSchema: .*award_description", plan)) == (
        name in QUERIES_REQUIRING_DESCRIPTIONS
    )
    assert not re.search(r"\) Sort\w*\nInput .*\bcontent#", plan)


@pytest.mark.parametrize(
    "name", ["cohort_outlays", "money_expiration", "outlay_rule_comparison"]
)
def test_cohort_reports_use_one_scan_and_two_hash_aggregations(plans, name):
    operators = re.findall(r"^\(\d+\) (\w+)", plans[name], re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert not {"Sort", "SortAggregate", "Window"} & set(operators)


def test_recipient_totals_does_not_sort_transactions(plans):
    assert not re.search(
        r"\) Sort\w*\nInput .*\b(txn_seq|award_id_fain)#", plans["recipient_totals"]
    )


def test_filters_common_to_all_requests_are_pushed_down(spark, tmp_path):
    requests = [
        request(1, 2023, program_numbers=["10.868"], agencies=["Energy"]),
        request(2, 2023, program_numbers=["10.870", None], end_date=date(2023, 12, 31)),
        request(3, 2021, "awards"),
    ]
    folder = write_tables(tmp_path, download_requests=requests)
    (plan,) = collect_query_plans(
        spark, folder, ["select_requested_transactions"]
    ).values()
    pushed_filters = re.search(r"PushedFilters: .*action_date.*", plan)[0]
    assert (
        "GreaterThanOrEqual(action_date,2022-10-01), LessThanOrEqual(action_date,2023-12-31)"
        in pushed_filters
    )
    assert (
        "In(cfda_number" in pushed_filters
        and "awarding_agency_name" not in pushed_filters
    )


def test_report_scans_ledger_at_most_eight_times(spark, sample_folder, tmp_path):
    ledger_df = read_ledger(spark, sample_folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    write_report(
        ledger_df.mapInArrow(count_rows, ledger_df.schema), str(tmp_path), AS_OF
    )
    assert 1 <= rows_read.value / ledger_df.count() <= 8
