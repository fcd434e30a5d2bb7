"""Entity resolution for recipients whose totals are split across multiple names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    regexp_replace,
    sequence,
    substring,
    upper,
    when,
    xxhash64,
)

from fundtrail.functions import ColumnOrName
from fundtrail.functions.money import total
from fundtrail.scaling.components import connected_components
from fundtrail.scaling.hot_keys import with_group_aggregates
from fundtrail.schema import AMOUNT, AWARD_ID, RECIPIENT, STATE
from fundtrail.workspace import materialize


def resolve_recipient_identities(ledger: DataFrame) -> DataFrame:
    """Group names transitively linked by shared awards, labeling each group with the name that sorts first."""
    recipient_awards = materialize(
        ledger.filter(isnotnull(RECIPIENT))
        .groupBy(RECIPIENT, AWARD_ID)
        .agg(F.sum(AMOUNT).alias("net"))
    )
    # Link each name on an award to the minimum name to connect them without generating all pairs.
    edges = with_group_aggregates(
        recipient_awards.filter(isnotnull(AWARD_ID)),
        AWARD_ID,
        lowest_name=F.min(RECIPIENT),
    )
    components = connected_components(
        edges.select(RECIPIENT, "lowest_name")
    ).withColumnRenamed("node", RECIPIENT)
    recipients = materialize(
        recipient_awards.groupBy(RECIPIENT)
        .agg(total("net").alias("net"))
        .join(components, RECIPIENT, "left")
        .select(RECIPIENT, coalesce("root", RECIPIENT).alias("group_name"), "net")
    )
    return with_group_aggregates(
        recipients, "group_name", group_size=count("*"), group_net=F.sum("net")
    ).drop("net")


def normalize_name(name: ColumnOrName) -> Column:
    """Uppercase a name and remove non-alphanumeric characters."""
    return regexp_replace(upper(name), r"[^\p{L}\p{Nd}]+", "")


def find_spelling_variants(ledger: DataFrame) -> DataFrame:
    """Find name pairs in the same state whose normalized forms have an edit distance (`edits`) of 0 or 1."""
    names = materialize(
        ledger.select(STATE, RECIPIENT)
        .dropna()
        .distinct()
        .withColumn("plain", normalize_name(RECIPIENT))
        .withColumn("form", xxhash64(STATE, "plain"))
    ).filter("plain != ''")
    normalized_names = names.groupBy(STATE, "plain", "form").agg(
        count("*").alias("spellings")
    )
    exact_matches = normalized_names.filter("spellings > 1").selectExpr(
        "form AS form_a", "form AS form_b"
    )
    candidate_pairs = (
        _find_single_edit_pairs(normalized_names).union(exact_matches).distinct()
    )

    def select_with_suffix(suffix: str) -> DataFrame:
        return names.select(STATE, RECIPIENT, "plain", "form").toDF(
            *(f"{name}_{suffix}" for name in ("state", "name", "plain", "form"))
        )

    # Candidates were matched by hash, so verify them against the actual strings.
    return (
        candidate_pairs.join(select_with_suffix("a"), "form_a")
        .join(select_with_suffix("b"), "form_b")
        .filter("state_a = state_b AND (form_a != form_b OR name_a < name_b)")
        .select(
            col("state_a").alias(STATE),
            least("name_a", "name_b").alias("name_a"),
            greatest("name_a", "name_b").alias("name_b"),
            levenshtein("plain_a", "plain_b", 1).alias("edits"),
        )
        .filter("edits >= 0")
    )


def _find_single_edit_pairs(normalized_names: DataFrame) -> DataFrame:
    """Find candidate pairs by self-joining on each name with at most one character deleted (symmetric delete).

    Two names are one substitution apart if deleting the same position makes them equal, and one insertion apart if
    a deletion turns one into the other. A deletion variant is shared by at most one name per position and character,
    so large states and common words cannot skew the join. All deletions within a run of repeated characters produce
    the same variant, so each run emits just one, which can match any position.
    """
    variant = expr("concat(left(plain, deleted - 1), substring(plain, deleted + 1))")
    prev_char, char, next_char = (
        substring("plain", col("deleted") + offset, lit(1)) for offset in (-1, 0, 1)
    )
    deletions = normalized_names.withColumn(
        "deleted", explode(sequence(lit(0), length("plain")))
    )
    variants = deletions.filter((col("deleted") <= 1) | (char != prev_char)).select(
        xxhash64(STATE, variant).alias("remainder"),
        when(char == next_char, 0).otherwise(col("deleted")).alias("deleted"),
        "form",
    )
    return (
        variants.alias("a")
        .join(variants.alias("b").hint("merge"), "remainder")
        .filter(
            "a.form < b.form AND (a.deleted = b.deleted OR a.deleted = 0 OR b.deleted = 0)"
        )
        .selectExpr("a.form AS form_a", "b.form AS form_b")
    )
