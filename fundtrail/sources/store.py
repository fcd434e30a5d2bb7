"""Plain partitioned Parquet tables that any reader can open, with partition-level overwrites.

This module never deletes paths directly. It relies on Spark's overwrite mode, scoped to the affected partitions.
"""

import secrets
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fundtrail.schema import YEAR
from fundtrail.sources.folders import list_entries


class DataNotLoadedError(FileNotFoundError):
    """Raised when a job tries to read data that has not been loaded."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class PartitionedTable:
    """A Parquet table partitioned by one integer column. Without a `schema`, file schemas are merged by name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path
        self.column = column
        self.schema = schema

    def partitions(self) -> list[int]:
        prefix = f"{self.column}="
        names = list_entries(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all partitions, or the requested ones that exist. Files in other partitions are never listed."""
        selected_partitions = [
            value
            for value in self.partitions()
            if partitions is None or value in partitions
        ]
        if not selected_partitions and self.schema is None:
            error_detail = "" if partitions is None else f" out of {sorted(partitions)}"
            raise DataNotLoadedError(
                f"No {self.column}{error_detail} is stored in {self.path}"
            )
        if not selected_partitions:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        reader = (
            reader.schema(self.schema)
            if self.schema
            else reader.option("mergeSchema", True)
        )
        return reader.parquet(*map(self._folder, selected_partitions))

    def replace(self, df: DataFrame, partitions: Iterable[int] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any listed `partitions` for which it has no rows.

        New files are staged and committed once all are written. Other partitions are left untouched.
        """
        old_files = {
            value: list_entries(self.spark, self._folder(value)) for value in partitions
        }
        df.write.partitionBy(self.column).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path, "overwrite")
        for value, files in old_files.items():
            if list_entries(self.spark, self._folder(value)) == files:
                create_empty_df(self.spark, df.schema).drop(self.column).write.parquet(
                    self._folder(value), "overwrite"
                )

    def append(self, df: DataFrame) -> None:
        """Append rows using a random attempt ID to isolate the write.

        By default all appends share one staging folder, so they would commit files left behind by a killed write.
        """
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        df.write.partitionBy(self.column).options(**write_options).parquet(
            self.path, "append"
        )

    def _folder(self, value: int) -> str:
        return f"{self.path}/{self.column}={value}"


def open_year_store(
    spark: SparkSession, folder: str, kind: str, schema: StructType | None = None
) -> PartitionedTable:
    """Return the table for one kind of download, partitioned as `<folder>/<kind>/fiscal_year=<year>`."""
    return PartitionedTable(spark, f"{folder}/{kind}", YEAR, schema)
