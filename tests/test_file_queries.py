"""Check queries over binary files against a brute-force reference implementation."""

import io
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from fundtrail.plans import extracts, reports, stores, streams
from fundtrail.plans.settings import FIRST_RUN_CUTOFF
from fundtrail.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD_ID,
    DESCRIPTION,
    END_DATE,
    OUTLAY,
    PROGRAM,
    RECIPIENT,
    STATE,
    YEAR,
)
from tests.brute_force import (
    ParsedFile,
    amount,
    as_float,
    day,
    is_finished,
    parse_extract_files,
    expected_stored_files,
    expected_stored_rows,
)
from tests.builders import read_rows
from tests.compare import assert_same_rows

TRACKED_PROGRAM = "10.868"
MONEY_COLUMN_PATTERN = "amount|obligation|outlay|value"
OBLIGATION_COLUMNS = (AMOUNT, "total_obligated_amount", "award_amount")


def test_extract_file_audit(spark, folder):
    delivery_counts = Counter(
        row["file_id"] for row in read_rows(folder, "extract_files")
    )
    expected = []
    for file in parse_extract_files(folder):
        parsed = file["opened"]
        metadata = (
            file["file_id"],
            file["file_name"],
            delivery_counts[file["file_id"]],
            len(file["content"]),
        )
        counts = (
            parsed.csv_members,
            parsed.other_members,
            len(parsed.records),
            len(parsed.columns),
        )
        expected.append((*metadata, parsed.format, *counts))
    assert {row[4] for row in expected} == {"zip", "csv", "empty", "unreadable"}
    assert_same_rows(extracts.extract_file_audit(spark, folder), expected)


def test_decode_extract_files(spark, folder):
    columns = (
        AWARD_ID,
        ACTION_DATE,
        AMOUNT,
        "total_obligated_amount",
        PROGRAM,
        RECIPIENT,
        DESCRIPTION,
    )
    expected = [
        (file["file_id"], record_no, member, *map(fields.get, columns))
        for file in parse_extract_files(folder)
        for record_no, (member, fields) in enumerate(file["opened"].records, 1)
    ]
    assert_same_rows(extracts.decode_extract_files(spark, folder), expected)


def test_resolve_column_roles(spark, folder):
    expected = [
        (
            file["file_id"],
            parsed.first_column("cfda|program_number"),
            next(
                (name for name in parsed.columns if AMOUNT in name),
                parsed.first_column("obligat"),
            ),
            parsed.first_column("outlay", "total") or parsed.first_column("outlay"),
            parsed.first_column("award", "id"),
            parsed.first_column("recipient", "name"),
            parsed.first_column("state", "code"),
            ",".join(name for name in parsed.columns if "date" in name.lower()) or None,
            ",".join(
                name
                for name in parsed.columns
                if re.search(MONEY_COLUMN_PATTERN, name.lower())
            )
            or None,
        )
        for file in parse_extract_files(folder)
        if (parsed := file["opened"]).columns
    ]
    assert_same_rows(extracts.resolve_column_roles(spark, folder), expected)


def test_canonicalize_extracts(spark, folder):
    expected = []
    for file in parse_extract_files(folder):
        parsed = file["opened"]
        text_cols = (AWARD_ID, parsed.first_column("cfda|program_number"))
        obligation_col = next(
            (name for name in OBLIGATION_COLUMNS if name in parsed.columns), None
        )
        amount_cols = (obligation_col, parsed.first_column("outlay", "total"))
        for record_no, (_, fields) in enumerate(parsed.records, 1):
            amounts = (as_float(amount(fields.get(name))) for name in amount_cols)
            expected.append(
                (file["file_id"], record_no, *map(fields.get, text_cols), *amounts)
            )
    assert_same_rows(extracts.canonicalize_extracts(spark, folder), expected)


def test_schema_drift(spark, folder):
    files_by_kind_year = defaultdict(list)
    columns_by_kind = defaultdict(set)
    for file in parse_extract_files(folder):
        if file["request"] and file["opened"].columns:
            files_by_kind_year[file["request"]["kind"], file["request"][YEAR]].append(
                file["opened"]
            )
            columns_by_kind[file["request"]["kind"]].update(file["opened"].columns)
    expected = []
    for (kind, year), files in files_by_kind_year.items():
        records = [fields for parsed in files for _, fields in parsed.records]
        for name in columns_by_kind[kind]:
            n_files_with_column = sum(name in parsed.columns for parsed in files)
            n_non_null = sum(name in fields for fields in records)
            expected.append(
                (
                    kind,
                    year,
                    name,
                    len(files),
                    n_files_with_column,
                    len(records),
                    n_non_null,
                )
            )
    assert_same_rows(extracts.extract_schema_drift(spark, folder), expected)


def test_ingest_transaction_extracts(spark, folder):
    expected = [
        (
            *(
                file["file_id"],
                record_no,
                year,
                fields.get(AWARD_ID),
                day(fields.get(ACTION_DATE)),
            ),
            *(as_float(amount(fields.get(name))) for name in (AMOUNT, OUTLAY)),
            *(
                day(fields.get(END_DATE)),
                fields.get(RECIPIENT),
                fields.get(STATE),
                fields.get(DESCRIPTION),
            ),
        )
        for year, file, record_no, fields in expected_stored_rows(
            folder, "transactions", TRACKED_PROGRAM
        )
    ]
    assert expected
    assert_same_rows(extracts.ingest_transaction_extracts(spark, folder), expected)


def test_ingest_award_extracts(spark, folder):
    rows = expected_stored_rows(folder, "awards", TRACKED_PROGRAM)
    columns = [name for _, file, _, _ in rows for name in file["opened"].columns]
    obligation_col = next(name for name in OBLIGATION_COLUMNS if name in columns)
    outlay_col = next(name for name in columns if "outlay" in name and "total" in name)
    expected = []
    for year in {row[0] for row in rows}:
        records = [fields for row_year, _, _, fields in rows if row_year == year]
        sums = {
            name: float(sum(amount(row.get(name)) or 0 for row in records))
            for name in (*OBLIGATION_COLUMNS, outlay_col)
        }
        total = next(
            (sums[name] for name in OBLIGATION_COLUMNS if sums[name] > 0), None
        )
        obligated = sums[obligation_col]
        outlayed = sums[outlay_col]
        outlay_metrics = (
            (obligated, outlayed, 100 * outlayed / obligated)
            if obligated > 0
            else (None, None, None)
        )
        expected.append((year, len(records), total, *outlay_metrics))
    assert_same_rows(extracts.ingest_award_extracts(spark, folder), expected)


def test_streaming_ingest(spark, folder):
    expected = []
    for (kind, year), files in expected_stored_files(folder).items():
        n_records_read = sum(len(file["opened"].records) for file in files)
        award_ids = [
            fields.get(AWARD_ID)
            for file in files
            for _, fields in file["opened"].kept(TRACKED_PROGRAM)
        ]
        expected.append(
            (
                kind,
                year,
                files[0]["request_id"],
                len(files),
                n_records_read,
                len(award_ids),
                len(set(award_ids) - {None}),
            )
        )
    assert_same_rows(streams.ingest_extracts_as_ready(spark, folder), expected)


def test_resume_interrupted_ingest(spark, folder):
    first_run_counts = Counter()
    second_run_counts = Counter()
    record_counts = Counter()
    for file in filter(is_finished, parse_extract_files(folder)):
        (
            first_run_counts
            if file["received_at"] < FIRST_RUN_CUTOFF
            else second_run_counts
        )[file["request_id"]] += 1
        record_counts[file["request_id"]] += len(file["opened"].records)
    stored_ids = {
        files[0]["request_id"] for files in expected_stored_files(folder).values()
    }
    expected = []
    for row in read_rows(folder, "download_requests"):
        key = row["request_id"]
        outcome = (
            "stored"
            if key in stored_ids
            else "superseded" if record_counts[key] else "waiting"
        )
        outcome = "failed" if (row["status"] or "").lower() == "failed" else outcome
        expected.append(
            (
                key,
                row["kind"],
                row[YEAR],
                outcome,
                first_run_counts[key],
                second_run_counts[key],
                record_counts[key],
            )
        )
    assert_same_rows(extracts.resume_interrupted_ingest(spark, folder), expected)


def test_extracts_to_dashboard(spark, folder):
    awards = defaultdict(
        lambda: {"net": Decimal(0), "paid": Decimal(0), "end": None, "cohort": None}
    )
    for year, _, _, fields in expected_stored_rows(
        folder, "transactions", TRACKED_PROGRAM
    ):
        award, obligation, outlayed = (
            awards[fields.get(AWARD_ID)],
            amount(fields.get(AMOUNT)) or 0,
            amount(fields.get(OUTLAY)),
        )
        award["net"] += obligation
        award["paid"] = award["paid"] if outlayed is None else outlayed
        award["end"] = day(fields.get(END_DATE)) or award["end"]
        award["cohort"] = award["cohort"] or (
            year if obligation > 0 and AWARD_ID in fields else None
        )
    expected = []
    for cohort in {award["cohort"] for award in awards.values()} - {None}:
        cohort_awards = [
            award for award in awards.values() if award["cohort"] == cohort
        ]
        net, outlayed = (
            sum(award[name] for award in cohort_awards) for name in ("net", "paid")
        )
        unspent = Counter()
        for award in cohort_awards:
            unspent[award["end"] and award["end"] <= date(2025, 12, 31)] += (
                award["net"] - award["paid"]
            )
        percentages = (
            float(100 * part / net) if net > 0 else 0.0
            for part in (outlayed, unspent[True], unspent[False])
        )
        expected.append(
            (cohort, len(cohort_awards), float(net), float(outlayed), *percentages)
        )
    assert_same_rows(reports.extracts_to_dashboard(spark, folder), expected)


def to_stored_date(value: date | datetime | str | None) -> date | None:
    if isinstance(value, str):
        return day(value) if re.fullmatch(r"\d{4}-\d\d-\d\d", value) else None
    return value.date() if isinstance(value, datetime) else value


def to_stored_amount(value: float | int | None) -> float | None:
    return (
        float(round(value, 2)) if value is not None and math.isfinite(value) else None
    )


def test_load_year_files(spark, folder):
    expected = []
    for file in read_rows(folder, "year_files"):
        name_match = re.search(r"_fy(\d{4})_awards\.parquet$", file["file_name"])
        try:
            rows = (
                pq.read_table(io.BytesIO(file["content"])).to_pylist()
                if name_match
                else []
            )
        except pa.ArrowInvalid:
            rows = []
        expected += [
            (
                *(
                    file["file_name"],
                    record_no,
                    row.get(YEAR, int(name_match[1])),
                    row.get(AWARD_ID),
                ),
                *(
                    to_stored_date(row.get(ACTION_DATE)),
                    to_stored_amount(row.get(AMOUNT)),
                    to_stored_amount(row.get(OUTLAY)),
                ),
                *(
                    to_stored_date(row.get(END_DATE)),
                    row.get(RECIPIENT),
                    row.get(STATE),
                ),
            )
            for record_no, row in enumerate(rows, 1)
        ]
    assert_same_rows(stores.load_year_files(spark, folder), expected)


def test_explain_load_filter(spark, folder):
    expected = []
    for (kind, year), files in expected_stored_files(folder).items():
        parsed_files = [
            (file["opened"], file["opened"].first_column("cfda|program_number"))
            for file in files
        ]
        unfiltered_counts = [
            len(parsed.records)
            for parsed, program_col in parsed_files
            if parsed.records and program_col is None
        ]
        n_stored = sum(len(parsed.kept(TRACKED_PROGRAM)) for parsed, _ in parsed_files)
        code_counts = Counter(
            fields.get(program_col, "nan")
            for parsed, program_col in parsed_files
            for _, fields in parsed.records
        )
        top_codes = (
            []
            if n_stored
            else sorted(code_counts, key=lambda code: (-code_counts[code], code))[:20]
        )
        reported_codes = [
            (code, code_counts[code], rank)
            for rank, code in enumerate(top_codes, 1)
            if "10." in code
        ]
        summary = (
            files[0]["request_id"],
            code_counts.total(),
            n_stored,
            len(unfiltered_counts),
            sum(unfiltered_counts),
        )
        expected += [
            (kind, year, code, *summary, count, rank)
            for code, count, rank in reported_codes or [(None,) * 3]
        ]
    assert_same_rows(extracts.explain_load_filter(spark, folder), expected)


def expected_year_profile(files: list[ParsedFile]) -> Iterator[tuple]:
    rows = [fields for parsed in files for _, fields in parsed.kept(TRACKED_PROGRAM)]
    merged = ParsedFile(
        "csv",
        columns=list(
            dict.fromkeys(name for parsed in files for name in parsed.columns)
        ),
    )
    amount_col = next(
        (
            name
            for name in (AMOUNT, "total_obligation", "award_amount")
            if name in merged.columns
        ),
        None,
    )
    total = (
        None
        if amount_col in (None, "award_amount")
        else float(sum(amount(row.get(amount_col)) or 0 for row in rows))
    )
    award_id_col = merged.first_column("award", "id")
    n_awards = award_id_col and len(
        {row[award_id_col] for row in rows if award_id_col in row}
    )
    dates_by_col = {
        name: {day(row.get(name)) for row in rows} - {None}
        for name in merged.columns
        if "date" in name.lower()
    }
    date_col, *date_range = next(
        (
            (name, min(dates), max(dates))
            for name, dates in dates_by_col.items()
            if dates
        ),
        (None,) * 3,
    )
    yield "profile", 0, date_col, total, len(rows), len(
        {YEAR, *merged.columns}
    ), n_awards, *date_range
    for dimension, keyword, max_length in (
        ("recipient", "name", 50),
        ("state", "code", None),
    ):
        group_col, sums = merged.first_column(dimension, keyword), defaultdict(Decimal)
        for row in rows:
            if amount_col and group_col in row:
                sums[row[group_col]] += amount(row.get(amount_col)) or 0
        for rank, name in enumerate(
            sorted(sums, key=lambda name: (-sums[name], name))[:10], 1
        ):
            yield dimension, rank, name[:max_length], float(sums[name]), *[None] * 5


def test_profile_loaded_extracts(spark, folder):
    expected = []
    for key, files in expected_stored_files(folder).items():
        if files_with_rows := [
            file["opened"] for file in files if file["opened"].kept(TRACKED_PROGRAM)
        ]:
            expected += [(*key, *row) for row in expected_year_profile(files_with_rows)]
    assert_same_rows(extracts.profile_loaded_extracts(spark, folder), expected)
