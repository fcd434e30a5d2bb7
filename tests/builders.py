"""Builders for small test datasets."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StringType

from fundtrail import schema
from fundtrail.schema import LEDGER_TYPES, MONEY_TYPE, build_schema
from fundtrail.sources.tables import SCHEMAS

EXTRA_RAW_COLUMNS = (
    "non_federal_funding_amount",
    "face_value_of_loan",
    "last_modified_date",
)
RAW_COLUMNS = (*schema.LEDGER_SCHEMA.names[2:], *EXTRA_RAW_COLUMNS)

TABLE_SCHEMAS = SCHEMAS | {
    "extract_rows": build_schema(
        LEDGER_TYPES | dict.fromkeys(RAW_COLUMNS, StringType())
    ),
    "award_summaries": build_schema(
        {name: LEDGER_TYPES[name] for name in (schema.AWARD_ID, schema.YEAR)}
        | dict.fromkeys(["award_base_action_date", schema.END_DATE], DateType())
        | dict.fromkeys(
            ["total_obligated_amount", "award_amount", "total_outlayed_amount"],
            MONEY_TYPE,
        )
        | dict.fromkeys([schema.RECIPIENT, schema.STATE, schema.PROGRAM], StringType())
    ),
}


def make_transaction(
    award,
    year,
    amount,
    outlay=None,
    day=None,
    end=None,
    name=None,
    state=None,
    **overrides,
) -> dict:
    """Build one ledger row. Dates are passed as ISO strings."""
    return {
        schema.AWARD_ID: award,
        schema.YEAR: year,
        schema.AMOUNT: None if amount is None else Decimal(str(amount)),
        schema.OUTLAY: None if outlay is None else Decimal(str(outlay)),
        schema.ACTION_DATE: day and date.fromisoformat(day),
        schema.END_DATE: end and date.fromisoformat(end),
        schema.RECIPIENT: name,
        schema.STATE: state,
        **overrides,
    }


def with_sequence_numbers(rows: Iterable[dict], first: int = 1) -> list[dict]:
    """Add a load sequence number to each row, starting at `first`."""
    return [{schema.SEQUENCE: number, **row} for number, row in enumerate(rows, first)]


def make_download(day: int, first: int, *rows: dict) -> list[dict]:
    """Add a fetch timestamp on the given day of November 2025 and sequence numbers starting at `first`."""
    return with_sequence_numbers(
        (
            {**row, schema.FETCHED_AT: datetime(2025, 11, day, tzinfo=UTC)}
            for row in rows
        ),
        first,
    )


def request(
    request_id: int,
    year: int,
    kind: str = schema.TRANSACTIONS,
    status="finished",
    **overrides,
) -> dict:
    return {
        "request_id": request_id,
        "kind": kind,
        schema.YEAR: year,
        "status": status,
        "start_date": date(year - 1, 10, 1),
        "end_date": date(year, 9, 30),
        "requested_at": datetime(2025, 10, 1, tzinfo=UTC),
        **overrides,
    }


def make_extract_file(
    file_id: int, request_id: int, content: bytes, day: int = 6
) -> dict:
    received_at = datetime(2025, 10, day, tzinfo=UTC)
    return dict(
        file_id=file_id,
        request_id=request_id,
        file_name=f"file{file_id}.zip",
        received_at=received_at,
        content=content,
    )


def csv_bytes(
    *rows: Sequence[str | None], line_end: str = "\n", encoding: str = "utf-8"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode(encoding)


def zip_bytes(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def parquet_bytes(columns: Mapping[str, pa.Array | list]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(dict(columns)), buffer)
    return buffer.getvalue()


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of table `name`."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_ledger_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "award_transactions", with_sequence_numbers(rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def list_data_files(folder: Path) -> dict[str, int]:
    """Map each Parquet path under `folder` to its modification time."""
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
