"""Paginate the award table. Views are batched to share a few passes over the data, regardless of page depth."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, islice, starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from fundtrail.operators.views import (
    DEFAULT_PAGE_SIZE,
    NUMBER_SORT_COLUMNS,
    View,
    with_search_columns,
    build_sort_key,
)
from fundtrail.scaling.bounded import top_n_per_group
from fundtrail.scaling.slices import SortOrder, number_rows, select_rows_by_position
from fundtrail.schema import AWARD_ID, EXPLORER_VIEWS_SCHEMA
from fundtrail.workspace import materialize, new_scratch_path

VIEWS_PER_PASS = 64
VIEWS_PER_FETCH = 10_000

# Up to this position, Spark applies each view's row limit before the shuffle. Deeper pages use positional slicing.
MAX_EARLY_POSITION = 1_000

# Views sort by different data types and directions. Each populates one of these columns and leaves the others
# null, so all views can share a single sort order.
_SORT_KEY_TYPES = {
    "_number_up": "decimal(38,6)",
    "_number_down": "decimal(38,6)",
    "_text_up": "string",
    "_text_down": "string",
}
_VIEW_ORDER = SortOrder(
    ("view_id", *_SORT_KEY_TYPES, "_no_id", AWARD_ID),
    descending=("_number_down", "_text_down"),
)
_UNSPENT_DESC_ORDER = SortOrder(
    ("unspent", "_no_id", AWARD_ID), descending=("unspent",)
)


def iter_saved_views(settings: DataFrame) -> Iterator[View]:
    """Iterate over the saved views in `settings`, fetching one partition at a time to bound driver memory."""
    settings = settings.select(*EXPLORER_VIEWS_SCHEMA.names)
    partitioned_settings = settings.repartition(
        settings.count() // VIEWS_PER_FETCH + 1, "view_id"
    )
    return (View(**row.asDict()) for row in partitioned_settings.toLocalIterator())


def paginate(awards: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Add `position`, `page_number` and `row_on_page` to each award, ordered by unspent balance descending."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one award, not {page_size}")
    numbered = number_rows(
        materialize(awards).withColumn("_no_id", isnull(AWARD_ID)), _UNSPENT_DESC_ORDER
    )
    return numbered.selectExpr(
        "position",
        f"(position - 1) div {page_size} + 1 AS page_number",
        f"(position - 1) % {page_size} + 1 AS row_on_page",
        *awards.columns,
    )


def pages(awards: DataFrame, views: Iterable[View]) -> DataFrame:
    """Return each view's requested page as `view_id`, `position` within the view's matches, and the award columns."""
    return _process_view_batches(_select_pages, awards, views)


def get_page_info(awards: DataFrame, views: Iterable[View]) -> DataFrame:
    """Return each view's match count, page count, and first and last positions shown (0 if the page is empty)."""
    return _process_view_batches(_compute_page_info, awards, views)


def _process_view_batches(
    process_batch: Callable[[DataFrame, Sequence[View]], DataFrame],
    awards: DataFrame,
    views: Iterable[View],
) -> DataFrame:
    """Process views in batches. Multiple batches append to a scratch table to keep the query plan size bounded."""
    batches = batched(views, VIEWS_PER_PASS)
    first_batches = list(islice(batches, 2))
    if not first_batches:
        return _process_view_batches(process_batch, awards.limit(0), [View()]).limit(0)
    if len(first_batches) == 1:
        return process_batch(
            _filter_awards_by_views(awards, first_batches[0]), first_batches[0]
        )
    awards, path = materialize(awards), new_scratch_path(awards.sparkSession, "pages")
    for batch in chain(first_batches, batches):
        process_batch(_filter_awards_by_views(awards, batch), batch).write.parquet(
            path, "append"
        )
    return awards.sparkSession.read.parquet(path)


def _filter_awards_by_views(awards: DataFrame, views: Sequence[View]) -> DataFrame:
    """Filter to awards matching any view. `_kept_by` has one element per view: its ID if it matches, otherwise null."""
    matching_view_ids = array(
        *(when(view.condition(), expr(f"{view.view_id:d}L")) for view in views)
    )
    # Drop unmatched rows with explode(), since a filter would evaluate every condition twice.
    explode_if_matched = explode(
        when(isnotnull(array_max("_kept_by")), array("_kept_by"))
    )
    return (
        with_search_columns(awards)
        .select(*awards.columns, matching_view_ids.alias("_kept_by"))
        .withColumn("_kept_by", explode_if_matched)
    )


def _compute_page_info(matched: DataFrame, views: Sequence[View]) -> DataFrame:
    def build_count_expr(index: int, view: View) -> str:
        page_number, page_size = view.page
        return f"({view.view_id:d}L, {page_number:d}L, {page_size:d}L, count(_kept_by[{index}]))"

    counts = matched.agg(
        expr(
            f"array({', '.join(starmap(build_count_expr, enumerate(views)))}) AS views"
        )
    )
    has_rows = "size >= 1 AND number >= 1 AND (number - 1) * size < matches"
    return counts.selectExpr(
        "inline(views) AS (view_id, number, size, matches)"
    ).selectExpr(
        "view_id",
        "matches AS total_records",
        "if(size >= 1, (matches + size - 1) div size, 0) AS total_pages",
        f"if({has_rows}, (number - 1) * size + 1, 0) AS showing_start",
        f"if({has_rows}, least(number * size, matches), 0) AS showing_end",
    )


def _select_pages(matched: DataFrame, views: Sequence[View]) -> DataFrame:
    if len({view.view_id for view in views}) < len(views):
        raise ValueError("Views that are served together need different ids")
    shallow_views = [
        view for view in views if math.prod(view.page) <= MAX_EARLY_POSITION
    ]
    if len(shallow_views) == len(views):
        return _select_shallow_pages(matched, shallow_views)
    matched = materialize(matched)
    deep_page_info = _compute_page_info(matched, views).filter(
        ~col("view_id").isin([view.view_id for view in shallow_views])
    )
    return _select_shallow_pages(matched, shallow_views).union(
        _select_deep_pages(
            matched, views, deep_page_info.filter("showing_start > 0").collect()
        )
    )


def _explode_by_view(matched: DataFrame, views: Sequence[View]) -> DataFrame:
    """Return one row per view and matching award, with the `_VIEW_ORDER` sort columns."""
    view_rows = matched.withColumn("view_id", explode("_kept_by")).drop("_kept_by")
    view_rows = view_rows.filter(col("view_id").isin([view.view_id for view in views]))
    return view_rows.withColumns(
        {**_build_sort_keys(views), "_no_id": isnull(AWARD_ID)}
    )


def _select_shallow_pages(matched: DataFrame, views: Sequence[View]) -> DataFrame:
    """Select shallow pages in a single scan. Each task keeps only the top rows per view to minimize the shuffle."""
    page_ends = {
        view.view_id: math.prod(view.page) for view in views if min(view.page) >= 1
    }
    page_starts = {
        view.view_id: lit(page_ends[view.view_id] - view.page[1] + 1)
        for view in views
        if view.view_id in page_ends
    }
    sort_columns = _VIEW_ORDER.sort_columns()[1:]
    top_rows = top_n_per_group(
        _explode_by_view(matched, views),
        ["view_id"],
        sort_columns,
        max(page_ends.values(), default=0),
    )
    is_on_page = col("position").between(
        _lookup_by_view(page_starts),
        _lookup_by_view({view_id: lit(end) for view_id, end in page_ends.items()}),
    )
    return top_rows.filter(is_on_page).select(
        "view_id", col("position").cast("long"), *matched.drop("_kept_by").columns
    )


def _select_deep_pages(
    matched: DataFrame, views: Sequence[View], page_infos: Sequence[Row]
) -> DataFrame:
    """Select each page in `page_infos` as a range of global row positions, with all matches ordered by view."""
    page_ranges, view_offsets, total_rows = [], {}, 0
    for info in sorted(page_infos):
        page_ranges.append(
            range(total_rows + info.showing_start, total_rows + info.showing_end + 1)
        )
        view_offsets[info.view_id] = lit(total_rows)
        total_rows += info.total_records

    view_rows = _explode_by_view(
        matched, [view for view in views if view.view_id in view_offsets]
    )
    position = col("position") - _lookup_by_view(view_offsets).cast("long")
    page_rows = select_rows_by_position(view_rows, _VIEW_ORDER, page_ranges, total_rows)
    return page_rows.select(
        "view_id", position.alias("position"), *matched.drop("_kept_by").columns
    )


def _build_sort_keys(views: Sequence[View]) -> dict[str, Column]:
    sort_keys: dict[str, dict[int, Column]] = {name: {} for name in _SORT_KEY_TYPES}
    for view in views:
        key_type = "number" if view.sorted_by in NUMBER_SORT_COLUMNS else "text"
        direction = "down" if view.sort_descending else "up"
        sort_keys[f"_{key_type}_{direction}"][view.view_id] = build_sort_key(
            view.sorted_by
        )
    return {
        name: _lookup_by_view(sort_keys[name]).cast(data_type)
        for name, data_type in _SORT_KEY_TYPES.items()
    }


def _lookup_by_view(values_by_view: dict[int, Column]) -> Column:
    """Build a CASE expression that returns the value for the row's `view_id`, or null if there is none."""
    case_expr = when(lit(False), None)
    view_id_column = col("view_id")
    for view_id, value in values_by_view.items():
        case_expr = case_expr.when(view_id_column == view_id, value)
    return case_expr
