"""Generate a full set of small input tables dominated by edge cases. All names and corrupt files are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa

from fundtrail import schema
from tests.builders import (
    RAW_COLUMNS,
    csv_bytes,
    make_extract_file,
    parquet_bytes,
    request,
    zip_bytes,
)

YEARS = (2019, 2021, 2022, 2023, 2024, 2025)
STATES = ("IA", "IA", "MN", "NE", "ia", "IA ", "", "null", "nullx", None)
PROGRAMS = (
    "10.868",
    "10.868",
    "10.868",
    "10.870",
    "10.87",
    " 10.868",
    "110.204",
    "",
    None,
)
TEXTS = (
    "plain",
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "NaN",
    "é😀",
    None,
)
NAMES = (
    *(
        "Hill Dairy",
        "HILL DAIRY",
        "Hill Dairy.",
        "Hill Dairys",
        "Hil Dairy",
        "Hill Diary",
        "Mill Dairy",
    ),
    *(
        "Café Farms LLC",
        "CAFE FARMS LLC",
        "CAFÉ FARMS, LLC",
        "Straße 9",
        "STRASSE 9",
        "A",
        "B",
        "AB",
        "...",
        "",
    ),
    *(
        "Infinity Solar",
        "100% T_W Co",
        'The "Big Barn"',
        "\U0001d400 Wind",
        "Ａ Wind",
        "Long " * 15,
        None,
    ),
)
AMOUNT_TEXTS = (
    "12",
    "-3.5",
    " 7.005 ",
    "-7.005",
    "+.5",
    "5.",
    "1e3",
    "2.5E-2",
    "1e16",
    "$5",
    "1,234.50",
    "(7.00)",
)
DATE_TEXTS = (
    "2022-02-28",
    " 2024-02-29 ",
    "2023-02-29",
    "2022-1-5",
    "01/05/2022",
    "13/01/2022",
    "2022-03-04 23:59:59",
)
MISSING_TEXTS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", " NA", None)


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    requests = _generate_requests(rng)
    return {
        "award_transactions": _generate_ledger(rng, 1_500, YEARS),
        "refetched_transactions": [
            {
                **row,
                schema.FETCHED_AT: datetime(2025, 11, 1, tzinfo=UTC)
                + timedelta(microseconds=rng.randrange(3)),
            }
            for row in _generate_ledger(rng, 900, (2020, 2022, 2025))
        ],
        "award_summaries": _generate_summaries(rng),
        "extract_rows": [
            {schema.SEQUENCE: sequence_number, schema.YEAR: rng.choice(YEARS)}
            | {name: _random_field(rng, name) for name in RAW_COLUMNS}
            for sequence_number in range(600)
        ],
        "download_requests": requests,
        "extract_files": _generate_extract_files(rng, len(requests)),
        "year_files": _generate_year_files(),
        "explorer_views": _generate_views(rng),
        "ledger_downloads": [
            {
                **row,
                schema.FETCHED_AT: datetime(
                    rng.randrange(2021, 2025), 12, 31, 23, 59, tzinfo=UTC
                ),
            }
            for row in _generate_ledger(rng, 1_500, YEARS[:3])
        ],
    }


def _random_long(rng: Random) -> int:
    return rng.getrandbits(64) - 2**63


def _random_award_id(rng: Random) -> str | None:
    return rng.choice(
        ["HOT", rng.choice([None, "", "hot", "007"])] + [f"A{rng.randrange(250)}"] * 3
    )


def _random_amount(rng: Random) -> Decimal | None:
    cents = rng.choice(
        [
            0,
            1,
            -1,
            49,
            -49,
            50,
            -50,
            250,
            200_000,
            rng.randrange(-(10**6), 4 * 10**6),
            None,
        ]
    )
    return None if cents is None else Decimal(cents).scaleb(-2)


def _random_date(rng: Random) -> date | None:
    boundary_dates = [
        None,
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2022, 9, 30),
        date(2022, 10, 1),
        date(1969, 12, 31),
    ]
    return rng.choice(
        boundary_dates + [date(2019, 1, 1) + timedelta(rng.randrange(3_200))] * 4
    )


def _generate_ledger(rng: Random, size: int, years: tuple[int, ...]) -> list[dict]:
    rows = []
    for _ in range(size):
        award_id = _random_award_id(rng)
        linked_recipient = (
            f"Chain {int(award_id[1:]) // 3 + rng.randrange(2)}"
            if (award_id or "").startswith("A1")
            else None
        )
        row = {
            schema.YEAR: rng.choice(years),
            schema.AWARD_ID: award_id,
            schema.RECIPIENT: linked_recipient or rng.choice(NAMES),
            schema.STATE: rng.choice(STATES),
            schema.PROGRAM: rng.choice(PROGRAMS),
            schema.AGENCY: rng.choice(["Farms", "Waters", "", None]),
            schema.AWARD_TYPE: rng.choice(["04", "4", "A", None]),
            **{name: _random_amount(rng) for name in (schema.AMOUNT, schema.OUTLAY)},
            **{
                name: _random_date(rng)
                for name in (schema.ACTION_DATE, schema.START_DATE, schema.END_DATE)
            },
            **{
                name: rng.choice(TEXTS)
                for name in (schema.CITY, schema.DESCRIPTION, schema.OFFICE)
            },
        }
        rows += [row] * rng.choice([1] * 20 + [2, 3])
    sequence_numbers = [-(2**63), 2**63 - 1, *(_random_long(rng) for _ in rows[2:])]
    return [
        {**row, schema.SEQUENCE: sequence_number}
        for row, sequence_number in zip(rows, sequence_numbers)
    ]


def _generate_summaries(rng: Random) -> list[dict]:
    rows = [
        {
            schema.AWARD_ID: rng.choice(
                [_random_award_id(rng), f"A{rng.randrange(200, 300)}"]
            ),
            schema.YEAR: rng.choice(YEARS),
            schema.END_DATE: _random_date(rng),
            schema.RECIPIENT: rng.choice(NAMES),
            schema.STATE: rng.choice(STATES),
            **{
                name: _random_amount(rng)
                for name in (
                    "total_obligated_amount",
                    "award_amount",
                    "total_outlayed_amount",
                )
            },
        }
        for _ in range(400)
    ]
    return [
        row | {"total_obligated_amount": None} if row[schema.YEAR] == YEARS[0] else row
        for row in rows + rows[:20]
    ]


def _random_field(rng: Random, column: str) -> str | None:
    if "date" in column:
        choices = DATE_TEXTS
    elif any(keyword in column for keyword in ("amount", "obligation", "value")):
        choices = AMOUNT_TEXTS
    elif column.lower() in (schema.PROGRAM, "program_number"):
        choices = (*PROGRAMS, "10.868", f"10.{rng.randrange(30)}")
    else:
        choices = (_random_award_id(rng),) * 7 if column == schema.AWARD_ID else TEXTS
    return rng.choice(choices * 5 + MISSING_TEXTS)


def _generate_requests(rng: Random) -> list[dict]:
    return [
        request(
            request_id,
            rng.choice(YEARS[2:]),
            rng.choice(schema.KINDS),
            rng.choice(["finished"] * 4 + ["FINISHED", "Failed", "running", None]),
            agencies=rng.choice([None, [], ["Farms", "Farms", ""], [None]]),
            program_numbers=rng.choice([None, ["10.868", None], ["10.87"]]),
            award_types=rng.choice([[], ["04"]]),
            start_date=rng.choice([date(1, 1, 1), date(2022, 10, 1), date(2030, 1, 1)]),
        )
        for request_id in range(1, 25)
    ]


def _generate_csv(rng: Random) -> bytes:
    edge_case_columns = (
        "Program_Number",
        "Award_ID_FAIN",
        "fiscal_year",
        "file_id",
        "odd.`name",
        "",
        "consolidated_flag",
    )
    amount_columns = (
        "total_obligated_amount",
        "award_amount",
        "total_outlayed_amount",
        "supplemental_outlay_amount",
    )
    header = [name for name in RAW_COLUMNS if rng.random() < 0.85] + rng.sample(
        edge_case_columns + amount_columns + RAW_COLUMNS[:2], 3
    )
    rng.shuffle(header)
    records = [
        [_random_field(rng, name) for name in header]
        for _ in range(rng.choice([0, 1, 8, 30]))
    ]
    records = [record[: rng.choice([0, 2] + [None] * 10)] for record in records]
    csv_options = dict(
        line_end=rng.choice(["\n", "\r\n"]), encoding=rng.choice(["utf-8", "utf-8-sig"])
    )
    return csv_bytes(header, *records, **csv_options)


def _generate_extract_files(rng: Random, request_count: int) -> list[dict]:
    valid_payloads = [_generate_csv(rng) for _ in range(30)]
    valid_payloads += [
        zip_bytes(
            {
                "b.csv": _generate_csv(rng),
                "x.CSV": _generate_csv(rng),
                "a.csv": _generate_csv(rng),
            }
        )
        for _ in range(30)
    ]
    edge_case_payloads = [
        b"",
        b"\n\n",
        zip_bytes({}),
        zip_bytes({"notes.txt": b"nothing", "empty.csv": b""}),
        valid_payloads[-1][:-40],
        zip_bytes(
            {"good.csv": _generate_csv(rng), "bad.csv": b"award_id_fain\n\xff\n"}
        ),
        b'award_id_fain,recipient_name\nA1,fine\nA2,"never closed\n',
        b"award_id_fain\nA1\nA2,too long\n",
        b'\naward_id_fain,recipient_name\n""\nA3,6" pipe',
    ]
    files = [
        make_extract_file(
            _random_long(rng),
            rng.randint(1, request_count + 1),
            content,
            day=rng.randint(8, 14),
        )
        for content in valid_payloads + edge_case_payloads
    ]
    return files + rng.sample(files, 8)


def _generate_year_files() -> list[dict]:
    timestamps = [
        datetime(2022, 3, 1, 23, 59),
        datetime(1969, 12, 31, 23, 0),
        None,
        datetime(2024, 2, 29),
    ]
    float_parquet = parquet_bytes(
        {
            schema.AMOUNT: [0.1 + 0.2, float("nan"), float("-inf"), 1e15],
            schema.AWARD_ID: ["007", "", "NA", None],
            schema.ACTION_DATE: timestamps,
            schema.END_DATE: ["2022-02-30", "2022-1-5", "2024-02-29", " 2024-02-29"],
        }
    )
    integer_parquet = parquet_bytes(
        {
            schema.YEAR: [2030, None],
            schema.OUTLAY: [5, None],
            schema.ACTION_DATE: [date(2021, 1, 1), None],
            schema.RECIPIENT: pa.array(["Hill Dairy", " x "]).dictionary_encode(),
            schema.STATE: [None, None],
        }
    )
    contents = {
        "a_fy2022_awards.parquet": float_parquet,
        "b_fy1999_fy2023_awards.parquet": integer_parquet,
        "c_fy2023_awards.parquet": parquet_bytes({"unrelated": [1, 2, 3]}),
        "d_fy2024_awards.parquet": float_parquet[:-9],
        "e_fy2024_awards.parquet": parquet_bytes(
            {schema.AWARD_ID: pa.array([], pa.string())}
        ),
        "f_fy2024_awards.parquet": b"",
        "g_FY2024_awards.parquet": float_parquet,
        "h_fy2024_transactions.parquet": float_parquet,
        "i_fy2024_awards.parquet.tmp": float_parquet,
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _generate_views(rng: Random) -> list[dict]:
    search_queries = [None, "", "DAIRY", "café", "%", "t_w", " ", '""']
    search_queries += ['"hill da" 2023', "-$0", '"ia  a1"', 'big "barn', '"1  $"']
    sort_columns = [
        schema.RECIPIENT,
        schema.CITY,
        schema.STATE,
        schema.AWARD_ID,
        "obligations",
        "outlays",
        "outlay_rate",
    ]
    return [
        {
            "view_id": view_id * 7 - 20,
            "page_style": rng.choice(["basic", "grid"] * 5 + ["other"]),
            "search_text": rng.choice(search_queries + [None] * 6),
            "states": rng.choice(
                [None, None, [], [], ["IA", ""], ["MN", None], [None]]
            ),
            "fiscal_years": rng.choice([None, None, [], [2023, 2024], [2019, None]]),
            "spend_status": rng.choice([None, "", "unspent", "fullyspent", "UNSPENT"]),
            "sort_column": rng.choice(
                [*sort_columns, "unspent", "fiscal_years", "transaction_count"]
            ),
            "sort_descending": rng.random() < 0.5,
            "page_number": rng.choice([1, 1, 1, 1, 2, 3, 0, 2**31 - 1]),
            "page_size": rng.choice([10, 10, 25, 250, -1, -1, 0, -5]),
        }
        for view_id in range(70)
    ]
