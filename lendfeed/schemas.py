"""Explicit schemas for the feeds and stored tables. No schema is inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()

# Decimals keep monetary sums exact, regardless of row order or partitioning.
MONEY = DecimalType(38, 2)

# Loan application stages, in funnel order.
STAGES = (
    "get_otp",
    "login_otp_sent",
    "login_otp_validated",
    "loan_account_details_filled",
    "kfs_agree_cta_clicked",
    "loan_summary_page_view",
    "loan_summary_page_proceedcta",
    "consent_otp_sent",
    "consent_otp_validated",
    "bookings",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DELIVERY_FIELDS = dict(
    row_id=_LONG, sheet_id=_LONG, file_date=_DATE, received_at=_TIMESTAMP
)
_LISTING_FIELDS = dict(path=_STRING, modification_time=_TIMESTAMP, length=_LONG)
_POSITION_FIELDS = dict(path=_STRING, sheet_no=_INT, row_no=_INT)
_BOOKING_FIELDS = dict(
    booked_amount=_DOUBLE, booked_status=_STRING, booking_timestamp=_TIMESTAMP
)
_FUNNEL_METRIC_FIELDS = dict(
    visits=_LONG, get_otp=_LONG, bookings=_LONG, booked_amount=_DOUBLE
)
_STAGE_DATE_FIELDS = dict.fromkeys(STAGES, _DATE)

POSITION_COLUMNS = tuple(_POSITION_FIELDS)
BOOKING_COLUMNS = tuple(_BOOKING_FIELDS)
FUNNEL_METRIC_COLUMNS = tuple(_FUNNEL_METRIC_FIELDS)

# Columns that the jobs read from each sheet type.
TXN_SHEET_COLUMNS = ("mt_acct", "txn_amount", "emi_prop_decile")
CUSTOMER_SHEET_COLUMNS = ("source", "customer_id", *STAGES, *_BOOKING_FIELDS)
FUNNEL_SHEET_COLUMNS = ("source", *_FUNNEL_METRIC_FIELDS)

# Feeds.
WORKBOOKS = _build_schema(**_LISTING_FIELDS, content=BinaryType())
TXN_ROWS = _build_schema(
    **_DELIVERY_FIELDS, **dict.fromkeys(TXN_SHEET_COLUMNS, _STRING)
)
LOAN_ROWS = _build_schema(
    **_DELIVERY_FIELDS,
    **dict.fromkeys(CUSTOMER_SHEET_COLUMNS, _STRING),
    remarks=_STRING,
)
FUNNEL_ROWS = _build_schema(**_DELIVERY_FIELDS, source=_STRING, **_FUNNEL_METRIC_FIELDS)
ACCOUNT_MAP = _build_schema(account_num=_STRING, user_id=_LONG)
USERS = _build_schema(user_id=_LONG)

# Card spend. emi_prop_decile_count is a decile: -1 if the account was missing from the feed, 0 if unparseable.
SNAPSHOT = _build_schema(
    account_num=_STRING,
    user_id=_LONG,
    total_spends=_DOUBLE,
    number_of_transactions=_INT,
    emi_prop_decile_count=_INT,
    file_date=_DATE,
)
ACCOUNT_DAYS = _build_schema(
    file_date=_DATE,
    account_num=_STRING,
    total_spends=MONEY,
    number_of_transactions=_LONG,
    emi_prop_decile_count=_INT,
)
ACCOUNT_SKETCHES = _build_schema(file_date=_DATE, sketch=BinaryType())
LIVE_PROFILES = _build_schema(
    identity=_LONG,
    file_date=_DATE,
    eligible_spend=MONEY,
    eligible_txns=_LONG,
    prop_decile=_INT,
)

# Loans.
LOAN_STAGE = _build_schema(
    loan_id=_STRING,
    file_date=_DATE,
    **_STAGE_DATE_FIELDS,
    **_BOOKING_FIELDS,
    source=_STRING,
    customer_id=_STRING,
    remarks=_STRING,
)
FUNNEL_STAGE = _build_schema(source=_STRING, file_date=_DATE, **_FUNNEL_METRIC_FIELDS)
FINAL_FUNNEL = _build_schema(
    loan_id=_STRING, file_date=_DATE, **_STAGE_DATE_FIELDS, **_BOOKING_FIELDS
)
LOAN_REPORTS = _build_schema(
    loan_id=_STRING,
    file_date=_DATE,
    booking_timestamp=_TIMESTAMP,
    booked_status=_STRING,
)
DELIVERIES = _build_schema(sheet_id=_LONG)
LOAN_CONTROL = _build_schema(
    last_processed_date=_STRING, last_updated=_STRING, job=_STRING
)
BOOKINGS = _build_schema(
    loan_id=_STRING,
    booking_timestamp=_TIMESTAMP,
    booked_amount=MONEY,
    booking_date=_DATE,
)
BOOKING_HOURS = _build_schema(
    window_start=_TIMESTAMP, bookings=_LONG, booked_amount=_DOUBLE
)

# Audit logs of ingested, rejected and exported data.
FILE_LOG = _build_schema(
    **_LISTING_FIELDS,
    stored_as=_STRING,
    file_date=_DATE,
    verdict=_STRING,
    problem=_STRING,
    data_rows=_LONG,
    checked_at=_TIMESTAMP,
    micro_batch=_STRING,
)
REJECTED_LINES = _build_schema(
    **_POSITION_FIELDS, file_date=_DATE, reason=_STRING, cells=_STRING
)
EXTRA_CELLS = _build_schema(
    **_POSITION_FIELDS, file_date=_DATE, column_name=_STRING, cell_text=_STRING
)
EXPORT_LOG = _build_schema(
    export_id=_STRING,
    run_id=_STRING,
    batch_no=_LONG,
    digest=_STRING,
    profiles=_INT,
    tries=_INT,
    status=_STRING,
    last_answer=_STRING,
)


def build_rejects_schema(feed_schema: StructType) -> StructType:
    """Return the schema for a feed's rejected rows: the original columns plus the rejection reason."""
    return StructType([*feed_schema.fields, StructField("reason", _STRING)])
