"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "ÉTÉ été 夏 🙂 a\x00b",
    "x" * 5000,
    "same " * 300,
]


def random_text(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    """Generate space-separated random lowercase words of four to eight letters."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(n_distinct)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = ("ba", "ke", "di", "lo", "mu", "na", "re", "si", "to", "vu")
    return "".join(syllables[int(digit)] for digit in f"{word_id:02}")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of (ID, text) rows with at most three partitions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).coalesce(3)


def with_clashing_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add sentinel columns set to "mine": the given names, internal column names, and a name containing a dot."""
    return docs_df.withColumns(
        {name: lit("mine") for name in (*names, "result", "count", "row", "a.b")}
    )


def assert_columns_untouched(rows: Iterable, *names: str) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in (*names, "result", "count", "row", "a.b")
    )


def read_table_rows(
    folder: str, table: str = "documents", columns: tuple[str, ...] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
