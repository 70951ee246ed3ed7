"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from lendfeed.schemas import STAGES

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number_sql(expr: str, data_type: str) -> str:
    stripped = strip_sql(expr)
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_number = f"regexp_full_match({stripped}, '{number_pattern}') AND abs(TRY_CAST({stripped} AS DOUBLE)) < 1e15"
    return f"CASE WHEN {is_number} THEN TRY_CAST({stripped} AS {data_type}) END"


def finite_or_zero_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} ELSE 0 END"


def to_money_sql(expr: str) -> str:
    return f"CAST({finite_or_zero_sql(expr)} AS DECIMAL(38, 2))"


def render_per_stage(template: str, separator: str = ", ") -> str:
    """Render the template with each funnel stage's ``{name}`` and 1-based ``{no}``, and join the results."""
    return separator.join(
        template.format(name=name, no=stage_number)
        for stage_number, name in enumerate(STAGES, 1)
    )


STAGE_COLUMNS = render_per_stage("{name}")
FINAL_COLUMNS = f"loan_id, file_date, {STAGE_COLUMNS}, booked_amount, booked_status, booking_timestamp"
FINAL_AGGREGATES = f"""max(file_date) AS file_date, {render_per_stage("min({name}) AS {name}")},
    max(booked_amount) AS booked_amount, max(booked_status) AS booked_status,
    max(booking_timestamp) AS booking_timestamp"""
LATEST_FIRST_ORDER = "file_date DESC, booking_timestamp DESC NULLS LAST, upper(booked_status) DESC NULLS LAST"

WATERMARK_SUBQUERY = """(SELECT coalesce(max(TRY_CAST(last_processed_date AS DATE)), '-infinity'::DATE) FROM loan_control
    WHERE regexp_full_match(last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))"""

TRANSACTIONS_CTE = f"""
parsed AS (
    SELECT *, {parse_number_sql("txn_amount", "DECIMAL(18, 2)")} AS read_amount,
           {parse_number_sql("emi_prop_decile", "DOUBLE")} AS read_decile
    FROM txn_rows),
transactions AS (
    SELECT *, trim(mt_acct, ' ') AS account_num, coalesce(read_amount, 0) AS amount,
           coalesce(TRY_CAST(trunc(read_decile) AS INTEGER), 0) AS decile
    FROM parsed),
rollups AS (
    SELECT file_date, account_num, sum(amount) AS spend, count(*) AS txns, max(decile) AS decile
    FROM transactions GROUP BY ALL)"""

_STAGE_FLAG_TEMPLATE = "CASE WHEN lower(trim({name}, ' ')) IN ('1', '1.0', 'true', 'yes') THEN file_date END AS {name}"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

CUSTOMER_ROWS_CTE = f"""
keyed_rows AS (
    SELECT row_id, sheet_id, {strip_sql("source")} || '_' || {strip_sql("customer_id")} AS loan_id, file_date,
           {render_per_stage(_STAGE_FLAG_TEMPLATE)}, {parse_number_sql("booked_amount", "DOUBLE")} AS booked_amount, booked_status,
           CASE WHEN regexp_full_match({strip_sql("booking_timestamp")}, '{_TIMESTAMP_PATTERN}')
                THEN TRY_CAST({strip_sql("booking_timestamp")} AS TIMESTAMP) END AS booking_timestamp,
           source, customer_id, remarks
    FROM loan_rows),
customer_rows AS (SELECT * FROM keyed_rows WHERE loan_id IS NOT NULL AND file_date IS NOT NULL)"""

LATEST_STATUSES_CTE = f"""
latest AS (
    SELECT loan_id, file_date, upper(booked_status) AS latest_status FROM loan_stage
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

_ADMISSION_PREDICATE = "(t.status IS NULL OR (t.status = 'BOOKED' AND upper(r.booked_status) IS NOT DISTINCT FROM 'APPROVED'))"

# Apply the status gate recursively, one sheet at a time. Each step carries a loan's accumulated rows as a list.
STATUS_GATE_CTE = f"""{CUSTOMER_ROWS_CTE},
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY loan_id ORDER BY file_date, sheet_id) AS step
    FROM customer_rows WHERE file_date > {WATERMARK_SUBQUERY}),
tables(loan_id, step, held, status) AS (
    SELECT loan_id, 0::BIGINT,
           list(struct_pack(file_date, booking_timestamp, booked_status)),
           first(upper(booked_status) ORDER BY {LATEST_FIRST_ORDER})
    FROM (SELECT DISTINCT loan_id FROM numbered) LEFT JOIN loan_stage USING (loan_id) GROUP BY loan_id
    UNION ALL
    SELECT loan_id, step, list(struct_pack(file_date, booking_timestamp, booked_status)),
           first(upper(booked_status) ORDER BY {LATEST_FIRST_ORDER})
    FROM (
        SELECT loan_id, step, unnest(list_concat(held, entering), recursive := true)
        FROM (
            SELECT r.loan_id, r.step, any_value(t.held) AS held,
                   list(struct_pack(r.file_date, r.booking_timestamp, r.booked_status)) FILTER (
                       {_ADMISSION_PREDICATE} AND NOT list_contains([h.file_date FOR h IN t.held], r.file_date)) AS entering
            FROM tables t JOIN numbered r ON r.loan_id = t.loan_id AND r.step = t.step + 1
            GROUP BY r.loan_id, r.step))
    GROUP BY loan_id, step),
gated AS (
    SELECT r.*, CASE WHEN NOT {_ADMISSION_PREDICATE} THEN 'gated'
                     WHEN list_contains([h.file_date FOR h IN t.held], r.file_date) THEN 'duplicate'
                     ELSE 'inserted' END AS outcome
    FROM numbered r JOIN tables t ON r.loan_id = t.loan_id AND r.step = t.step + 1)"""

NEW_FUNNEL_METRICS_CTE = f"""
figures AS (
    SELECT * REPLACE ({strip_sql("source")} AS source) FROM funnel_rows
    WHERE source IS NOT NULL AND file_date IS NOT NULL),
new_figures AS (
    SELECT row_id, source, file_date, visits, get_otp, bookings, booked_amount
    FROM figures ANTI JOIN funnel_stage USING (source, file_date)
    QUALIFY sheet_id = min(sheet_id) OVER (PARTITION BY source, file_date))"""
