"""Size-guarded broadcasts and collects, and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import broadcast, col, row_number

from fundtrail.functions import ColumnOrName

MAX_BROADCAST_ROWS = 500_000
MAX_COLLECTED_ROWS = 20_000


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if `rows` has at most `MAX_BROADCAST_ROWS` rows; otherwise fall back to a shuffle join.

    Assumes narrow rows. Triggers a count unless `row_count` provides the exact count or an upper bound.
    """
    row_count = rows.count() if row_count is None else row_count
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def collect_bounded(
    rows: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect job metadata, such as the years to process. Raise rather than truncate if it exceeds `max_rows`."""
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}")
    return collected_rows


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    size: int,
    rank: str = "position",
) -> DataFrame:
    """Return the top `size` rows of each group, with a 1-based row number in the column named by `rank`.

    For sizes up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in each task
    before the shuffle, so a large group is never shuffled to a single task in full.
    """
    ranked_df = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank) <= size)
