from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import struct

from fundtrail.functions import display, fiscal, money, parsing, roles
from fundtrail.operators import cleaning
from fundtrail.operators.views import parse_search_terms
from fundtrail.schema import AMOUNT, OUTLAY, SEQUENCE, YEAR
from tests.builders import make_transaction, make_ledger_df

MONEY_PAIR_SCHEMA = "part decimal(38,2), whole decimal(38,2)"


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(list(rows), schema)
        .select(expression)
        .collect()
    ]


def assert_text_cases(spark, function, cases):
    assert (
        dict(zip(cases, evaluate(spark, function("text"), "text string", zip(cases))))
        == cases
    )


def test_parse_date(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "  2024-02-29 ", "2024-02-29 23:59:59", " 02/29/2024"],
        date(2024, 2, 29),
    )
    invalid = [
        *(
            "2023-02-29",
            "2024-2-29",
            "2024",
            "2024-02-29T10:00:00",
            "2024-02-29 24:00:00",
            "2024-02-29\n",
        ),
        *(
            "\t2024-02-29",
            "29/02/2024",
            "2/29/2024",
            "0000-01-01",
            "01/01/0000",
            "TBD",
            "",
            None,
        ),
    ]
    assert_text_cases(
        spark,
        parsing.parse_date,
        valid | {"1582-10-10": date(1582, 10, 10)} | dict.fromkeys(invalid),
    )


def test_parse_amount(spark):
    valid = {
        **{
            "12": "12",
            " -3.5 ": "-3.5",
            "+.5": "0.5",
            "5.": "5",
            "1.005": "1.01",
            "-1.005": "-1.01",
            "1.00499": "1",
        },
        **{
            "1e3": "1000",
            "2.5E-2": "0.03",
            "1e-999999999": "0",
            "0e99": "0",
            "0" * 60 + "7": "7",
        },
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = ["9999999999999999.995", "1e16", "1e999999999999"]
    invalid += ["$5", "1,234.50", "(7.00)", "5d", "inf", ".", "5\n", None]
    assert_text_cases(
        spark,
        parsing.parse_amount,
        {k: Decimal(v) for k, v in valid.items()} | dict.fromkeys(invalid),
    )


def test_only_exact_null_markers_parse_as_null(spark):
    unchanged = {text: text for text in ["nan", " NA", "None", " "]}
    assert_text_cases(
        spark, parsing.parse_text, unchanged | dict.fromkeys(parsing.NULL_MARKERS)
    )


@pytest.mark.parametrize("half_even", [True, False])
def test_rounded_percent_is_exact(spark, half_even):
    rng = Random(0)
    cents = [
        (rng.randrange(-9000, 9000), rng.choice([-2000, 16, 400, 2000, 777]))
        for _ in range(500)
    ]
    cents += [(25 * 10**18 + offset, 10**22) for offset in (-1, 0, 1)] + [
        (10**25, 1),
        (0, -5),
    ]

    def expected_percent(numerator, denominator):
        tenths = Fraction(1000 * numerator, denominator)
        half_up = int(tenths + Fraction(1 if tenths > 0 else -1, 2))
        return Fraction(round(tenths) if half_even else half_up, 10)

    rows = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    results = evaluate(
        spark,
        money.rounded_percent("part", "whole", half_even=half_even),
        MONEY_PAIR_SCHEMA,
        rows,
    )
    assert list(map(Fraction, results)) == [expected_percent(*pair) for pair in cents]


def test_format_dollars_rounds_half_away_from_zero_and_preserves_sign(spark):
    cases = {
        "1234.50": "$1,235",
        "-1234.50": "-$1,235",
        "-0.49": "-$0",
        "0": "$0",
        "999.50": "$1,000",
    }
    cases["99999999999999999999.49"] = "$99,999,999,999,999,999,999"
    rows = [(Decimal(text),) for text in cases]
    assert evaluate(
        spark, display.format_dollars("amount"), "amount decimal(28,2)", rows
    ) == list(cases.values())


def test_format_percent(spark):
    cases = {
        ("25.01", "2"): "1250.5%",
        ("0.25", "100"): "0.3%",
        ("-0.01", "100"): "-0.0%",
        ("-5", "-5"): "0.0%",
    }
    cases |= {
        ("5", "0"): "0.0%",
        ("0", "7"): "0.0%",
        ("9999999999999999", "0.01"): "99999999999999990000.0%",
    }
    rows = [tuple(map(Decimal, pair)) for pair in cases]
    assert evaluate(
        spark, display.format_percent("part", "whole"), MONEY_PAIR_SCHEMA, rows
    ) == list(cases.values())


def test_fiscal_year_starts_on_october_1(spark):
    month = fiscal.fiscal_month_of("day")
    date_parts = struct(
        fiscal.fiscal_year_of("day"),
        month,
        fiscal.fiscal_month_name(month),
        fiscal.format_month("day"),
    )
    dates = [date(2022, 9, 30), date(2022, 10, 1), date(2022, 11, 30), None]
    assert list(map(tuple, evaluate(spark, date_parts, "day date", zip(dates)))) == [
        (2022, 12, "Sep", "2022-09"),
        (2023, 1, "Oct", "2022-10"),
        (2023, 2, "Nov", "2022-11"),
        (None, None, None, "NaT"),
    ]


@pytest.mark.parametrize(
    "role, names, picked",
    [
        (roles.PROGRAM, ["id", "Program_Number", "cfda_number"], "Program_Number"),
        (
            roles.OBLIGATION,
            ["total_obligated", "x_federal_action_obligation"],
            "x_federal_action_obligation",
        ),
        (
            roles.OBLIGATION,
            ["Total_Obligated", "FEDERAL_ACTION_OBLIGATION"],
            "Total_Obligated",
        ),
        (roles.OUTLAY, ["extra_outlay", "Outlay\nTotal"], "Outlay\nTotal"),
        (roles.TOTAL_OUTLAY, ["extra_outlay"], None),
        (
            roles.COMMITMENT,
            ["award_amount", "total_obligated_amount\n", "x_federal_action_obligation"],
            "award_amount",
        ),
        (roles.DATE_LIKE, ["consolidated_flag", "action_date"], "consolidated_flag"),
        (roles.DATE, ["consolidated_flag", "last_update", "ActionDate"], "ActionDate"),
        (roles.DATE, ["candidate", "MANDATES", "enddate"], "enddate"),
        (roles.DATE, ["validated", "datesigned"], "datesigned"),
    ],
)
def test_role_resolves_same_name_from_list_and_array_column(spark, role, names, picked):
    assert role.pick(names) == picked
    assert evaluate(
        spark, role.pick_in("names"), "names array<string>", [(names,)]
    ) == [picked]


def test_parse_search_terms():
    assert parse_search_terms('"Farms LLC"  2023 $2') == ["Farms LLC", "2023", "$2"]
    assert parse_search_terms('big "barn a"b ""') == ["big", "barn a", "b", ""]
    assert parse_search_terms('big "barn') == ["big", "barn"]


def test_date_and_amount_columns_are_inferred_by_name_unless_specified(spark):
    columns = ["a.date", "loan_value", "consolidated_flag", "fee"]
    df = spark.createDataFrame([("01/05/2022", "7", "Y", "8")], columns)
    assert tuple(cleaning.parse_dates_and_amounts(df).first()) == (
        date(2022, 1, 5),
        7,
        "Y",
        "8",
    )
    assert tuple(
        cleaning.parse_dates_and_amounts(df, dates=[], amounts=["fee"]).first()
    ) == ("01/05/2022", "7", "Y", 8)


def test_clean_logs_counts_and_skips_filter_without_program_column(spark, caplog):
    df = spark.createDataFrame([("10.870",), ("10.87",), (None,)], ["CFDA"])
    with caplog.at_level("INFO", "fundtrail"):
        assert cleaning.clean(df, ["10.870"]).count() == 1
    assert "3 records before the program filter, 1 after" in caplog.text
    assert cleaning.clean(df.toDF("code"), ["10.870"]).count() == 3


def test_with_fiscal_year_uses_requested_year_or_derives_it_from_date(spark):
    ledger_df = make_ledger_df(spark, make_transaction("A", 1, 5, day="2022-10-01"))
    assert [
        cleaning.with_fiscal_year(ledger_df, year).first()[YEAR]
        for year in (2030, None)
    ] == [2030, 2023]


def test_conform_reports_source_columns_for_amounts(spark):
    columns = [
        YEAR,
        "obligation_date",
        "other_outlay",
        "Total_Obligated",
        "total_outlayed_amount",
    ]
    conformed = cleaning.conform(
        spark.createDataFrame([(2022, date(2022, 1, 1), 1, 2.5, 3)], columns)
    )
    assert conformed.sources == {
        AMOUNT: "Total_Obligated",
        OUTLAY: "total_outlayed_amount",
        YEAR: YEAR,
    }
    assert tuple(conformed.ledger.select(AMOUNT, OUTLAY, "action_date").first()) == (
        Decimal("2.5"),
        3,
        None,
    )
    assert SEQUENCE not in conformed.ledger.columns


def test_conform_applies_overrides_and_derives_missing_year(spark):
    df = spark.createDataFrame(
        [(date(2022, 10, 1), 1, 2)], ["signed_on", "obligated", "award_amount"]
    )
    ledger_df = cleaning.conform(
        df, {AMOUNT: "award_amount", "action_date": "signed_on"}
    ).ledger
    assert tuple(ledger_df.select(YEAR, AMOUNT).first()) == (2023, 2)
