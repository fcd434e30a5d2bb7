"""Parquet tables with one row per key, maintained through incremental merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, pmod, struct
from pyspark.sql.types import StructType

from fundtrail.sources.folders import list_entries, list_entries_newest_first
from fundtrail.sources.store import PartitionedTable
from fundtrail.workspace import materialize

DEFAULT_BUCKETS = 8

# Prefix of the staging directories that Spark's dynamic partition overwrite creates under the table path.
_STAGING_PREFIX = ".spark-staging-"

# Buffered changes are merged once they exceed this fraction of the table's row count.
MAX_PENDING_RATIO = 0.2


class KeyedTable:
    """One row per non-null key at `<folder>/current`, hash-bucketed so that a merge rewrites only affected buckets.

    Merged buckets are written once: Spark stages them all and then swaps them in. If a run is interrupted during the
    swap, the next merge recovers the missing bucket from the staging directory, so unchanged rows are never lost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._columns = schema.names
        self._key = key
        self._buckets = buckets
        self._bucket = f"bucket_of_{buckets}"
        bucketed_schema = StructType(list(schema)).add(self._bucket, "integer")
        self._current = PartitionedTable(
            spark, f"{folder}/current", self._bucket, bucketed_schema
        )
        partition_cols = {
            name.split("=")[0]
            for name in list_entries(spark, self._current.path)
            if "=" in name
        }
        if partition_cols - {self._bucket}:
            raise ValueError(
                f"{self._current.path} is partitioned by {', '.join(partition_cols)}, not {self._bucket}"
            )

    def read(self) -> DataFrame:
        return self._current.read().select(*self._columns)

    def is_new(self) -> bool:
        return not (self._current.partitions() or self._abandoned())

    def finish_swap(self) -> None:
        """Recover buckets that are missing after an interrupted merge."""
        for staging_table in self._abandoned():
            if missing_buckets := set(staging_table.partitions()) - set(
                self._current.partitions()
            ):
                self._current.replace(
                    staging_table.read(missing_buckets), missing_buckets
                )

    def _abandoned(self) -> list[PartitionedTable]:
        """Return the staging tables left by interrupted merges, newest first."""
        table = self._current
        folders = list_entries_newest_first(table.spark, table.path, _STAGING_PREFIX)
        return [
            PartitionedTable(
                table.spark, f"{table.path}/{name}", table.column, table.schema
            )
            for name in folders
        ]

    def merge(self, changes: DataFrame, is_deletion: str = "false") -> None:
        """Upsert each row of `changes`, or delete its key where `is_deletion` is true.

        `changes` is evaluated exactly once, and the merge is idempotent.
        """

        def select_upserts(df: DataFrame) -> DataFrame:
            return df.filter(~expr(is_deletion)).select(*self._columns, self._bucket)

        self.finish_swap()
        changes = changes.withColumn(
            self._bucket, pmod(F.hash(self._key), lit(self._buckets))
        )
        if self.is_new():
            self._current.replace(select_upserts(changes))
            return
        changes = materialize(changes)
        if affected_buckets := [
            bucket for (bucket,) in changes.select(self._bucket).distinct().collect()
        ]:
            unchanged_df = self._current.read(affected_buckets).join(
                changes, self._key, "left_anti"
            )
            self._current.replace(
                unchanged_df.unionByName(select_upserts(changes)), affected_buckets
            )


class BufferedTable:
    """A merge-on-read `KeyedTable` for frequent small upserts, which would otherwise rewrite most buckets every time.

    Upserts are appended to `<folder>/changes` and applied at read time. They are compacted into the table above
    `MAX_PENDING_RATIO` or on `merge_pending`, so maintenance cost scales with change volume rather than table size.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        self._table = KeyedTable(spark, folder, schema, key)
        self._key = key
        change_schema = StructType(list(schema)).add("change_no", "integer")
        self._changes = PartitionedTable(
            spark, f"{folder}/changes", "change_no", change_schema
        )
        # High-water mark, stored as empty partitions: all changes up to a partition's change_no have been merged.
        self._merged = PartitionedTable(
            spark, f"{folder}/merged", "change_no", change_schema
        )

    def read(self) -> DataFrame:
        base_df = self._table.read()
        pending = self._pending()
        if not pending:
            return base_df
        latest_df = self._latest(pending)
        return (
            base_df.join(latest_df, self._key, "left_anti")
            .unionByName(latest_df)
            .select(*base_df.columns)
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, evaluating it exactly once. The operation is idempotent."""
        if self._table.is_new():
            self._table.merge(df)
            return
        self._table.finish_swap()
        change_no = (
            max(self._changes.partitions() + self._merged.partitions(), default=0) + 1
        )
        self._changes.replace(df.withColumn("change_no", lit(change_no)))
        if (
            self._changes.read(self._pending()).count()
            > MAX_PENDING_RATIO * self._table.read().count()
        ):
            self.merge_pending()

    def merge_pending(self) -> None:
        """Merge pending changes into `<folder>/current`, for consumers that read it as plain Parquet."""
        if pending := self._pending():
            self._table.merge(self._latest(pending))
            self._merged.replace(self._changes.read([]), [max(pending)])

    def _pending(self) -> list[int]:
        high_water_mark = max(self._merged.partitions(), default=0)
        return [
            change_no
            for change_no in self._changes.partitions()
            if change_no > high_water_mark
        ]

    def _latest(self, change_nos: list[int]) -> DataFrame:
        df = (
            self._changes.read(change_nos)
            .groupBy(self._key)
            .agg(max_by(struct("*"), "change_no").alias("row"))
        )
        return df.select("row.*").drop("change_no")
