"""Profile the loaded data, allowing for source column names that differ between years."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fundtrail.operators.profiles import (
    ProfileColumns,
    profile,
    rank_top_recipients_and_states,
)
from fundtrail.scaling.parallel import run_concurrently
from fundtrail.schema import YEAR
from fundtrail.sources.extract_store import ExtractStore
from fundtrail.sources.store import create_empty_df

_SCHEMA = f"""kind string, {YEAR} int, list_name string, position int, label string, total decimal(38,2),
    row_count bigint, column_count int, unique_awards bigint, date_start date, date_end date"""


def profile_store(store: ExtractStore) -> DataFrame:
    """Return one 'profile' row plus the top recipients and states for each non-empty kind and year.

    In the profile row, `label` is the column used for the date range. Each year scans only its own files.
    """
    year_dfs = run_concurrently(
        store.spark,
        [
            partial(_profile_year, store, *partition)
            for partition in store.filled_years()
        ],
    )
    empty_df = create_empty_df(store.spark, StructType.fromDDL(_SCHEMA))
    return reduce(lambda acc, df: acc.unionByName(df), year_dfs, empty_df)


def _profile_year(store: ExtractStore, kind: str, year: int) -> DataFrame:
    df = store.years(kind).read([year])
    source_columns = store.delivered_names(kind, df)
    profile_columns = ProfileColumns.by_role(source_columns)
    stats_df = profile(df, columns=profile_columns).withColumnsRenamed(
        {"date_column": "label", "total_obligations": "total"}
    )
    literals = {
        "list_name": "profile",
        "position": 0,
        "column_count": len({YEAR, *source_columns}),
    }
    stats_df = stats_df.withColumns(
        {name: lit(value) for name, value in literals.items()}
    )
    rankings_df = rank_top_recipients_and_states(df, columns=profile_columns)
    return stats_df.unionByName(rankings_df, allowMissingColumns=True).withColumn(
        "kind", lit(kind)
    )
