"""Skew-aware group aggregates that avoid shuffling all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, when

HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 10_000

# Expected sample count for a key at the threshold. A key with twice as many rows is almost always detected.
_SAMPLED_ROWS_PER_HOT_KEY = 25


def find_hot_keys(rows: DataFrame, key: str, row_threshold: int = HOT_KEY_ROWS) -> list:
    """Return the most frequent keys estimated by sampling to exceed `row_threshold` rows, up to `MAX_HOT_KEYS`.

    Any other key is below the threshold or accounts for less than 1 / `MAX_HOT_KEYS` of the table.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = (
        counts_df.filter(col("count") > row_threshold * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys_df.collect()]


def with_group_aggregates(
    rows: DataFrame, key: str, hot_keys: Sequence | None = None, **aggregates: Column
) -> DataFrame:
    """Add `aggregates` to each row, equivalent to a window partitioned by `key`. Null keys form one group.

    Non-hot keys use a window. Hot keys are aggregated separately and broadcast-joined back, so their rows are never
    shuffled. The choice of hot keys affects only partition balance, not the result. `rows` is evaluated several
    times, so materialize it first if it is expensive to compute.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    if not hot_keys:
        return rows.withColumns(window_exprs)

    key_col = col(key)
    is_hot = when(key_col.isNull(), None in hot_keys).otherwise(
        key_col.isin([k for k in hot_keys if k is not None])
    )
    hot_df = rows.filter(is_hot)
    hot_agg_df = hot_df.groupBy(key_col.alias("_key")).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    hot_joined_df = hot_df.join(
        broadcast(hot_agg_df), key_col.eqNullSafe(col("_key"))
    ).drop("_key")
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(hot_joined_df)
