"""Data quality and reconciliation queries for the ledger and its reports."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import quality, recipients
from fundtrail.plans.catalog import query
from fundtrail.sources.tables import read_ledger, read_table


@query
def ledger_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize by year the rows and amounts that reports drop or misattribute due to missing or conflicting values."""
    return quality.build_quality_report(read_ledger(spark, folder))


@query
def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate transactions and the amount by which they inflate totals."""
    return quality.repeated_transactions(read_ledger(spark, folder))


@query
def cohort_coverage_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile total net obligations with the cohort reports, broken down by exclusion reason."""
    return quality.build_coverage_reconciliation(read_ledger(spark, folder))


@query
def overspent_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Return awards whose outlays exceed their obligations, each with a likely cause."""
    return quality.find_overspent_awards(read_ledger(spark, folder))


@query
def outlay_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the four rules for deriving an award's cumulative outlay, by cohort."""
    return quality.outlay_rule_comparison(read_ledger(spark, folder))


@query
def reconcile_summaries_with_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each award summary's total obligation equals the sum of the award's transactions."""
    return quality.reconcile_summaries(
        read_ledger(spark, folder), read_table(spark, folder, "award_summaries")
    )


@query
def recipient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group recipient names linked by shared awards so that totals can span name changes."""
    return recipients.resolve_recipient_identities(read_ledger(spark, folder))


@query
def recipient_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of recipient names in the same state that differ only by case, punctuation or one typo."""
    return recipients.find_spelling_variants(read_ledger(spark, folder))
