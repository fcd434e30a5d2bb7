"""Brute-force reference implementations of the file jobs, with an independent CSV parser."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.builders import read_rows

NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")
CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|(?!")([^,\r\n]*))(,|\r?\n|\Z)')


@dataclass
class ParsedFile:
    format: str
    csv_members: int = 0
    other_members: int = 0
    columns: list[str] = field(default_factory=list)
    records: list[tuple[str | None, dict]] = field(default_factory=list)

    def first_column(self, *patterns: str) -> str | None:
        """Return the first column whose lowercased name matches every regex pattern, or None."""
        return next(
            (
                name
                for name in self.columns
                if all(re.search(pattern, name.lower()) for pattern in patterns)
            ),
            None,
        )

    def kept(self, program: str) -> list[tuple[int, dict]]:
        column = self.first_column("cfda|program_number")
        records = enumerate((fields for _, fields in self.records), 1)
        return [
            (number, fields)
            for number, fields in records
            if column is None or fields.get(column) == program
        ]


def parse_csv(text: str) -> list[list[str]]:
    rows, row, offset = [], [], 0
    while offset < len(text) or row:
        match = CSV_FIELD_PATTERN.match(text, offset)
        if not match:
            raise ValueError("open quote")
        quoted, unquoted, delimiter = match.groups()
        if row or unquoted != "" or delimiter == ",":
            row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != "," and row:
            rows, row = [*rows, row], []
        offset = match.end()
    return rows


def parse_file(content: bytes) -> ParsedFile:
    if not content:
        return ParsedFile("empty")
    if zipfile.is_zipfile(io.BytesIO(content)):
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (name, archive.read(name))
            for name in archive.namelist()
            if name[-4:] == ".csv"
        ]
        parsed = ParsedFile("zip", len(members), len(archive.namelist()) - len(members))
    else:
        members = [(None, content)]
        parsed = ParsedFile("csv", 1)
    for member, raw in members:
        try:
            header, *rows = parse_csv(
                raw.decode("utf-8").removeprefix("\N{BYTE ORDER MARK}")
            ) or [[]]
        except ValueError:
            return ParsedFile("unreadable")
        if any(len(row) > len(header) for row in rows):
            return ParsedFile("unreadable")
        parsed.columns = list(dict.fromkeys(parsed.columns + header))
        for row in rows:
            fields = {name: row[header.index(name)] for name in header[: len(row)]}
            parsed.records.append(
                (
                    member,
                    {
                        name: text
                        for name, text in fields.items()
                        if text not in NULL_MARKERS
                    },
                )
            )
    return parsed


def amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?[\d.]+(e[+-]?\d+)? *", (text or "").lower()):
        return None
    rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**16 else None


def day(text: str | None) -> date | None:
    trimmed = (text or "").strip(" ")
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"):
        try:
            parsed = datetime.strptime(trimmed, date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == trimmed:
            return parsed.date()
    return None


def as_float(value: Decimal | None) -> float | None:
    return None if value is None else float(value)


def parse_extract_files(folder: str) -> list[dict]:
    """Return deduplicated extract files sorted by ID, with parsed content (`opened`) and `request`, if known."""
    requests = {
        row["request_id"]: row for row in read_rows(folder, "download_requests")
    }
    files = {row["file_id"]: row for row in read_rows(folder, "extract_files")}
    return [
        {
            **row,
            "opened": parse_file(row["content"]),
            "request": requests.get(row["request_id"]),
        }
        for _, row in sorted(files.items())
    ]


def is_finished(file: dict) -> bool:
    return (
        bool(file["request"])
        and (file["request"]["status"] or "").lower() == "finished"
    )


def expected_stored_files(folder: str) -> dict[tuple[str, int], list[dict]]:
    """Return the files of the finished, non-empty request with the highest ID for each kind and year."""
    files = [file for file in parse_extract_files(folder) if is_finished(file)]
    nonempty_requests = sorted(
        (file["request"] for file in files if file["opened"].records),
        key=lambda r: r["request_id"],
    )
    latest_ids = {
        (row["kind"], row["fiscal_year"]): row["request_id"]
        for row in nonempty_requests
    }
    return {
        key: [file for file in files if file["request_id"] == latest_ids[key]]
        for key in sorted(latest_ids)
    }


def expected_stored_rows(
    folder: str, kind: str, program: str
) -> list[tuple[int, dict, int, dict]]:
    """Return (year, file, record number, fields) for every stored row of the given kind, in storage order."""
    return [
        (year, file, number, fields)
        for (file_kind, year), files in expected_stored_files(folder).items()
        for file in files
        for number, fields in file["opened"].kept(program)
        if file_kind == kind
    ]
