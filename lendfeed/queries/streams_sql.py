"""What the streams of ``lendfeed.queries.streams`` hold once they have drained, in DuckDB's SQL."""

from lendfeed.queries import loans_sql
from lendfeed.queries.shared_sql import (
    CUSTOMER_ROWS_CTE,
    NEW_FUNNEL_METRICS_CTE,
    TRANSACTIONS_CTE,
    to_money_sql,
)

STREAM_STATUS_GATE = loans_sql.STATUS_GATE_REPLAY

STREAM_FINAL_FUNNEL = loans_sql.FINAL_FUNNEL_REBUILD

STREAM_FUNNEL_INSERT_ONLY = f"WITH {NEW_FUNNEL_METRICS_CTE} SELECT * FROM new_figures"

STREAM_PROFILE_UPDATES = f"""
WITH {TRANSACTIONS_CTE}
SELECT user_id AS identity, file_date, sum(amount)::DOUBLE AS eligible_spend, count(*) AS eligible_txns,
       max(decile) AS prop_decile
FROM transactions JOIN (SELECT DISTINCT * FROM account_map WHERE user_id IS NOT NULL) USING (account_num)
GROUP BY user_id, file_date
QUALIFY file_date = max(file_date) OVER (PARTITION BY user_id)"""

STREAM_BOOKING_WINDOWS = f"""
WITH {CUSTOMER_ROWS_CTE}
SELECT date_trunc('hour', booking_timestamp) AS window_start, count(*) AS bookings,
       sum({to_money_sql("amount")})::DOUBLE AS booked_amount
FROM (SELECT loan_id, booking_timestamp, max(booked_amount) AS amount FROM customer_rows
      WHERE booking_timestamp IS NOT NULL AND upper(booked_status) IN ('BOOKED', 'APPROVED') GROUP BY ALL)
GROUP BY ALL"""
