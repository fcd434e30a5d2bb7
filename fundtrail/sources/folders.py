"""Inspect paths using the Hadoop file systems configured in Spark."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def _list_statuses(spark: SparkSession, folder: str) -> list:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def list_entries(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in `folder`, or an empty set if it does not exist."""
    return {entry.getPath().getName() for entry in _list_statuses(spark, folder)}


def list_entries_newest_first(
    spark: SparkSession, folder: str, prefix: str
) -> list[str]:
    """Return the entry names in `folder` that start with `prefix`, most recently modified first."""
    mtimes = {
        entry.getPath().getName(): entry.getModificationTime()
        for entry in _list_statuses(spark, folder)
    }
    return sorted(
        (name for name in mtimes if name.startswith(prefix)),
        key=mtimes.get,
        reverse=True,
    )
