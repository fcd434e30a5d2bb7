"""Build the award table, with one row per award, for the award browser."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
)

from fundtrail.functions.display import format_dollars, format_percent, format_years
from fundtrail.functions.money import percent, total
from fundtrail.functions.ordering import newest_first
from fundtrail.operators.status import OutlayRule, aggregate_award_outlay
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    CITY,
    OFFICE,
    RECIPIENT,
    STATE,
    YEAR,
)


def rollup(
    ledger: DataFrame,
    attribute_cols: Sequence[str] = (RECIPIENT, CITY, STATE, OFFICE),
    rule: OutlayRule = OutlayRule.OLDEST,
) -> DataFrame:
    """Aggregate the ledger to one row per award ID. Rows with a null ID are grouped as one award.

    `attribute_cols` are taken from the latest row, even when null. `fiscal_years` is a sorted array. The award browser
    shows the oldest reported outlay, so `unspent` can differ from the cohort reports.
    """
    obligations = total(AMOUNT)
    outlays = aggregate_award_outlay(ledger, rule)
    measures = {
        "fiscal_years": sort_array(collect_set(YEAR)),
        "obligations": obligations,
        "outlays": outlays,
        "unspent": obligations - outlays,
        "outlay_rate": percent(outlays, obligations),
        "first_action_date": F.min(ACTION_DATE),
        "last_action_date": F.max(ACTION_DATE),
        "transaction_count": count("*"),
    }
    latest_row = min_by(struct(*attribute_cols), newest_first()).alias("newest")
    # Aggregating strings forces a sort-based aggregation. IDs share long prefixes, so sorting by hash first is faster.
    awards = ledger.groupBy(F.hash(AWARD_ID), AWARD_ID).agg(
        latest_row, *(expr.alias(name) for name, expr in measures.items())
    )
    return awards.select(AWARD_ID, "newest.*", *measures)


def display_columns() -> dict[str, Column]:
    """Return the expressions that format `rollup` output as strings, keyed by listing column name."""
    return {
        **{name: col(name) for name in (AWARD_ID, RECIPIENT, CITY, STATE)},
        "location": concat_ws(", ", CITY, STATE),
        "obligated": format_dollars("obligations"),
        "outlayed": format_dollars("outlays"),
        "unspent": format_dollars("unspent"),
        "outlay_percent": format_percent("outlays", "obligations"),
        "fiscal_years": format_years("fiscal_years"),
    }


def listing(
    awards: DataFrame, columns: Sequence[str] = (), *, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns unchanged, followed by the requested display `columns` (all by default) as strings."""
    display_exprs = display_columns()
    unknown_cols = [name for name in columns if name not in display_exprs]
    if unknown_cols:
        raise ValueError(
            f"Unknown listing columns {unknown_cols}; choose from {list(display_exprs)}"
        )
    return awards.select(
        *keep, *(display_exprs[name].alias(name) for name in columns or display_exprs)
    )


def count_by_fiscal_year(ledger: DataFrame) -> DataFrame:
    """Count distinct awards per fiscal year. An award is counted in every year in which it has a row."""
    return (
        ledger.select(YEAR, AWARD_ID)
        .distinct()
        .groupBy(YEAR)
        .agg(count("*").alias("award_count"))
    )


def get_facets(awards: DataFrame) -> DataFrame:
    """Return the sorted values of the 'state' and 'fiscal_year' facets. A null state sorts as the string 'null'."""

    def build_facet(facet: str, value: Column) -> Column:
        return struct(lit(facet).alias("facet"), value.cast("string").alias("value"))

    year_facets = transform(
        "fiscal_years", lambda year: build_facet("fiscal_year", year)
    )
    facets_df = awards.select(
        inline(array_append(year_facets, build_facet("state", col(STATE))))
    ).distinct()
    window = Window.partitionBy("facet").orderBy(
        coalesce("value", lit("null")), isnull("value")
    )
    return facets_df.select(
        "facet", row_number().over(window).alias("position"), "value"
    )
