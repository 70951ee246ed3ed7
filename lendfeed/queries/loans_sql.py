"""The results of ``lendfeed.queries.loans`` in DuckDB's SQL."""

from lendfeed.queries.shared_sql import (
    CUSTOMER_ROWS_CTE,
    FINAL_AGGREGATES,
    FINAL_COLUMNS,
    STATUS_GATE_CTE,
    LATEST_STATUSES_CTE,
    NEW_FUNNEL_METRICS_CTE,
)

CUSTOMER_ROW_INGEST = (
    f"WITH {CUSTOMER_ROWS_CTE} SELECT row_id, {FINAL_COLUMNS} FROM customer_rows"
)

LATEST_LOAN_STATUS = f"""
WITH {LATEST_STATUSES_CTE}
SELECT *, CASE WHEN latest_status IS NULL THEN 'open' WHEN latest_status = 'BOOKED' THEN 'booked'
               ELSE 'closed' END AS gate_state
FROM latest"""

STATUS_GATE_STEP = f"""
WITH {CUSTOMER_ROWS_CTE}, {LATEST_STATUSES_CTE}
SELECT row_id, loan_id, r.file_date, booked_status, latest_status
FROM customer_rows r LEFT JOIN latest USING (loan_id)
WHERE latest_status IS NULL OR (latest_status = 'BOOKED' AND upper(booked_status) = 'APPROVED')"""

STATUS_GATE_REPLAY = f"""
WITH RECURSIVE {STATUS_GATE_CTE}
SELECT row_id, loan_id, file_date, booked_status FROM gated WHERE outcome = 'inserted'"""

DROPPED_LOAN_ROWS = f"""
WITH RECURSIVE {STATUS_GATE_CTE}
SELECT row_id, r.loan_id, r.file_date,
       CASE WHEN r.file_date IS NULL THEN 'undated' WHEN r.loan_id IS NULL THEN 'no_key'
            ELSE coalesce(outcome, 'late') END AS reason
FROM keyed_rows r LEFT JOIN gated USING (row_id)
WHERE outcome IS DISTINCT FROM 'inserted'"""

LOAN_STAGE_MERGE = f"""
WITH {CUSTOMER_ROWS_CTE}
SELECT {FINAL_COLUMNS}, source, customer_id, remarks FROM loan_stage
UNION ALL
SELECT {FINAL_COLUMNS}, source, customer_id, remarks FROM customer_rows ANTI JOIN loan_stage USING (loan_id, file_date)
QUALIFY sheet_id = min(sheet_id) OVER (PARTITION BY loan_id, file_date)"""

FUNNEL_STAGE_MERGE = f"""
WITH {NEW_FUNNEL_METRICS_CTE}
SELECT * FROM funnel_stage UNION ALL BY NAME SELECT * EXCLUDE (row_id) FROM new_figures"""

FINAL_FUNNEL_REBUILD = (
    f"SELECT loan_id, {FINAL_AGGREGATES} FROM loan_stage GROUP BY loan_id"
)

FINAL_FUNNEL_INCREMENTAL = f"""
WITH RECURSIVE {STATUS_GATE_CTE}
SELECT loan_id, {FINAL_AGGREGATES},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM (SELECT {FINAL_COLUMNS}, false AS is_new FROM loan_stage
      UNION ALL
      SELECT {FINAL_COLUMNS}, true FROM gated WHERE outcome = 'inserted')
GROUP BY loan_id"""
