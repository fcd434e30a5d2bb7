"""Read and write standard CSV: a header row, quotes escaped by doubling, and multiline quoted fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark's reader only distinguishes them if nullValue is set
# to something else, so use a sentinel that does not occur in the data. It is never written.
_READER_NULL_SENTINEL = "\N{SYMBOL FOR NULL}\N{WORD JOINER}"


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write `df` as CSV to a path that must not already exist.

    Single-column output gets a trailing comma, because a null would otherwise be a blank line, which readers skip.
    """
    if len(df.columns) - len(partition_by) == 1:
        df = df.withColumn("", lit(None).cast("string"))
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *partition_by: str
) -> DataFrame:
    """Read the output of `write_csv`, preserving the original values."""
    csv_schema = (
        StructType(list(schema)).add("", "string")
        if len(schema) - len(partition_by) == 1
        else schema
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_READER_NULL_SENTINEL, mode="FAILFAST"
    )
    return reader.schema(csv_schema).csv(path).select(*schema.names)
