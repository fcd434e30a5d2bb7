"""Window functions over an entire table or a very large group without a single-partition sort.

The table is range-partitioned into slices. A window runs within each slice, and its result is combined with a small
summary of the preceding slices. Range boundaries are literals in the query plan, so slice assignment is
deterministic across passes and task retries, and no intermediate caching is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

SLICE = "_slice"

MIN_SLICE_ROWS = 200
TARGET_SLICE_ROWS = 2_000_000
MAX_SLICES = 16_384
SLICES_PER_SPAN = 8
SAMPLED_KEYS_PER_SLICE = 32
MIN_SAMPLED_KEYS = 2_000


@dataclass(frozen=True)
class SortOrder:
    """Sort columns that together uniquely identify each row. As in Spark, null sorts as the lowest value."""

    columns: tuple[str, ...]
    descending: tuple[str, ...] = ()

    def sort_columns(self) -> list[Column]:
        return [
            desc(name) if name in self.descending else asc(name)
            for name in self.columns
        ]

    def has_reached(self, boundary: Column) -> Column:
        """Return whether the row sorts at or after the `boundary` struct, swapping operands for descending columns."""
        left, right = [], []
        for name in self.columns:
            row_value = col(name)
            boundary_value = boundary[name].alias(name)
            left.append(boundary_value if name in self.descending else row_value)
            right.append(row_value if name in self.descending else boundary_value)
        return struct(*left) >= struct(*right)


@dataclass(frozen=True)
class Slicing:
    """Range partitioning for a sort order. `cuts` holds the JSON-encoded boundary keys that each start a new slice."""

    order: SortOrder
    key_type: StructType
    cuts: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: SortOrder,
        row_count: int | None = None,
        at_least: int = 1,
    ) -> "Slicing":
        """Sample boundaries that split `rows` into roughly equal slices. Sampling affects only slice balance.

        Creates at least one slice per core and no fewer than `at_least`, unless the slices would be too small.
        """
        row_count = rows.count() if row_count is None else row_count
        at_least = max(at_least, rows.sparkSession.sparkContext.defaultParallelism)
        num_slices = max(
            math.ceil(row_count / TARGET_SLICE_ROWS),
            min(at_least, row_count // MIN_SLICE_ROWS),
        )
        keys_df = rows.select(*order.columns)
        return cls(
            order,
            keys_df.schema,
            _sample_range_boundaries(
                keys_df, order, row_count, min(num_slices, MAX_SLICES)
            ),
        )

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def cut_keys(self, indices: slice = slice(None)) -> Column:
        """Return the selected boundary keys as a constant array of structs."""
        return from_json(
            lit(f"[{','.join(self.cuts[indices])}]"), ArrayType(self.key_type)
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column: the number of boundaries at or before the row, found by bitwise binary search."""
        slice_id, boundary = col(SLICE), col("_cut")
        updated_slice_id = slice_id * 2 + (
            boundary.isNotNull() & self.order.has_reached(boundary)
        ).cast("int")
        rows = rows.withColumn(SLICE, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cut_keys(slice(2**bit - 1, None, 2 ** (bit + 1)))
            rows = rows.withColumn("_cut", get(midpoints, slice_id)).withColumn(
                SLICE, updated_slice_id
            )
        # The explode blocks predicate pushdown on the slice column. Pushing a filter down would inline each search
        # step into the next, making the expression grow exponentially.
        return rows.drop("_cut").withColumn(SLICE, explode(array(slice_id)))

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition to one partition per slice, in slice order, for a window partitioned by `SLICE`."""
        return sliced_df.repartitionById(self.count, SLICE)


def _sample_range_boundaries(
    keys_df: DataFrame, order: SortOrder, row_count: int, num_slices: int
) -> list[str]:
    if num_slices <= 1:
        return []
    sample_size = max(MIN_SAMPLED_KEYS, num_slices * SAMPLED_KEYS_PER_SLICE)
    sample_df = (
        keys_df.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy(*order.sort_columns())
        .limit(2 * sample_size)
    )
    json_keys_df = sample_df.agg(
        collect_list(to_json(struct(*order.columns))).alias("keys")
    )
    boundaries_expr = f"transform(sequence(1L, {num_slices - 1}), cut -> get(keys, int(size(keys) * cut div {num_slices})))"
    return json_keys_df.select(array_compact(expr(boundaries_expr))).first()[0]


def number_rows(
    rows: DataFrame, order: SortOrder, row_count: int | None = None
) -> DataFrame:
    """Sort `rows` and add a consecutive, 1-based `position` column.

    The sort columns are scanned several times, so materialize expensive inputs. Passing `row_count` saves one scan.
    """
    slicing = Slicing.of(rows, order, row_count)
    sliced_df = slicing.label(rows)
    return _with_position(
        slicing.spread(sliced_df), order, _compute_slice_offsets(sliced_df, slicing)
    )


def select_rows_by_position(
    rows: DataFrame,
    order: SortOrder,
    spans: Sequence[range],
    row_count: int | None = None,
) -> DataFrame:
    """Return the rows whose `number_rows` position falls within any of `spans`, in no particular order.

    Uses fine-grained slices and prunes those with no requested rows before the shuffle and sort.
    """
    slicing = Slicing.of(rows, order, row_count, at_least=SLICES_PER_SPAN * len(spans))
    sliced_df = slicing.label(rows)
    offsets = _compute_slice_offsets(sliced_df, slicing)
    slice_mask = [
        any(span.start <= next_offset and offset + 1 < span.stop for span in spans)
        for offset, next_offset in pairwise(offsets)
    ]
    position_filter = (
        " OR ".join(
            f"position BETWEEN {span.start} AND {span.stop - 1}" for span in spans
        )
        or "false"
    )
    return _with_position(
        sliced_df.filter(_lookup_by_slice(slice_mask)), order, offsets
    ).filter(position_filter)


def _compute_slice_offsets(sliced_df: DataFrame, slicing: Slicing) -> list[int]:
    """Return the starting row offset of each slice, followed by the total row count."""
    slice_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
    return list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(slicing.count)),
            initial=0,
        )
    )


def _with_position(
    sliced_df: DataFrame, order: SortOrder, offsets: Sequence[int]
) -> DataFrame:
    local_row_number = row_number().over(
        Window.partitionBy(SLICE).orderBy(*order.sort_columns())
    )
    return sliced_df.withColumn(
        "position", _lookup_by_slice(offsets).cast("bigint") + local_row_number
    ).drop(SLICE)


def _lookup_by_slice(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})[{SLICE}]")
