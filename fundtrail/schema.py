"""Column names and declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SEQUENCE = "txn_seq"
YEAR = "fiscal_year"
AWARD_ID = "award_id_fain"
ACTION_DATE = "action_date"
AMOUNT = "federal_action_obligation"
OUTLAY = "total_outlayed_amount_for_overall_award"
START_DATE = "period_of_performance_start_date"
END_DATE = "period_of_performance_current_end_date"
RECIPIENT = "recipient_name"
STATE = "recipient_state_code"
CITY = "recipient_city_name"
DESCRIPTION = "award_description"
OFFICE = "awarding_sub_agency_name"
PROGRAM = "cfda_number"
AGENCY = "awarding_agency_name"
AWARD_TYPE = "assistance_type_code"
FETCHED_AT = "fetched_at"
COHORT = "initial_obligation_fy"

# The two kinds of download: one row per action, or one row per award and year.
TRANSACTIONS = "transactions"
AWARDS = "awards"
KINDS = (TRANSACTIONS, AWARDS)

# Use a decimal type so that sums do not depend on how rows are partitioned.
MONEY_TYPE = DecimalType(18, 2)


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LEDGER_TYPES: dict[str, DataType] = {
    SEQUENCE: LongType(),
    YEAR: IntegerType(),
    AWARD_ID: StringType(),
    ACTION_DATE: DateType(),
    AMOUNT: MONEY_TYPE,
    OUTLAY: MONEY_TYPE,
    START_DATE: DateType(),
    END_DATE: DateType(),
    RECIPIENT: StringType(),
    STATE: StringType(),
    CITY: StringType(),
    DESCRIPTION: StringType(),
    OFFICE: StringType(),
    PROGRAM: StringType(),
    AGENCY: StringType(),
    AWARD_TYPE: StringType(),
}

LEDGER_SCHEMA = build_schema(LEDGER_TYPES)

REFETCHED_LEDGER_SCHEMA = build_schema(LEDGER_TYPES | {FETCHED_AT: TimestampType()})

LEDGER_DOWNLOADS_SCHEMA = build_schema(
    {
        name: REFETCHED_LEDGER_SCHEMA[name].dataType
        for name in REFETCHED_LEDGER_SCHEMA.names
        if name not in (RECIPIENT, CITY, DESCRIPTION, OFFICE, AGENCY)
    }
)

DOWNLOAD_REQUESTS_SCHEMA = build_schema(
    {
        "request_id": LongType(),
        "kind": StringType(),
        YEAR: IntegerType(),
        "agencies": ArrayType(StringType()),
        "program_numbers": ArrayType(StringType()),
        "award_types": ArrayType(StringType()),
        "start_date": DateType(),
        "end_date": DateType(),
        "requested_at": TimestampType(),
        "status": StringType(),
    }
)

EXTRACT_FILES_SCHEMA = build_schema(
    {
        "file_id": LongType(),
        "request_id": LongType(),
        "file_name": StringType(),
        "received_at": TimestampType(),
        "content": BinaryType(),
    }
)

YEAR_FILES_SCHEMA = build_schema({"file_name": StringType(), "content": BinaryType()})

EXPLORER_VIEWS_SCHEMA = build_schema(
    {
        "view_id": LongType(),
        "page_style": StringType(),
        "search_text": StringType(),
        "states": ArrayType(StringType()),
        "fiscal_years": ArrayType(IntegerType()),
        "spend_status": StringType(),
        "sort_column": StringType(),
        "sort_descending": BooleanType(),
        "page_number": IntegerType(),
        "page_size": IntegerType(),
    }
)
