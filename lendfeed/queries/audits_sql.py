"""The results of ``lendfeed.queries.audits`` in DuckDB's SQL."""

from lendfeed.queries.shared_sql import (
    STATUS_GATE_CTE,
    LATEST_STATUSES_CTE,
    NEW_FUNNEL_METRICS_CTE,
    STAGE_COLUMNS,
    finite_or_zero_sql,
)

FINAL_STATUS_MISMATCHES = f"""
WITH {LATEST_STATUSES_CTE}
SELECT loan_id, final_status, latest_status, file_date
FROM (SELECT loan_id, max(booked_status) AS final_status FROM loan_stage GROUP BY loan_id) JOIN latest USING (loan_id)
WHERE upper(final_status) IS DISTINCT FROM latest_status"""

GATE_LOST_PROGRESS = f"""
WITH RECURSIVE {STATUS_GATE_CTE},
ticks AS (
    SELECT loan_id, outcome, unnest(range(1, 11))::INTEGER AS stage_no, unnest([{STAGE_COLUMNS}]) AS day
    FROM (FROM gated UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM loan_stage)),
kept AS (FROM ticks WHERE day IS NOT NULL AND outcome = 'inserted')
SELECT loan_id, stage_no, min(day) AS reported_on
FROM ticks ANTI JOIN kept USING (loan_id, stage_no) WHERE day IS NOT NULL GROUP BY ALL"""

IGNORED_FUNNEL_CORRECTIONS = f"""
WITH {NEW_FUNNEL_METRICS_CTE},
merged AS (FROM funnel_stage UNION ALL BY NAME FROM new_figures)
SELECT row_id, source, file_date, visits, get_otp, bookings, booked_amount FROM figures f
WHERE NOT EXISTS (
    FROM merged m WHERE m.source = f.source AND m.file_date = f.file_date
        AND m.visits IS NOT DISTINCT FROM f.visits AND m.get_otp IS NOT DISTINCT FROM f.get_otp
        AND m.bookings IS NOT DISTINCT FROM f.bookings AND m.booked_amount IS NOT DISTINCT FROM f.booked_amount)"""

PROFILE_OVERWRITE_CONFLICTS = f"""
SELECT user_id AS identity, count(*) AS profiles, count(DISTINCT (spend, txns, decile)) AS distinct_profiles,
       min(spend) AS least_spend, max(spend) AS greatest_spend,
       min(decile) AS least_decile, max(decile) AS greatest_decile
FROM (SELECT user_id, {finite_or_zero_sql("total_spends")} AS spend, coalesce(number_of_transactions, 0) AS txns,
             coalesce(emi_prop_decile_count, 0) AS decile
      FROM active_snapshot WHERE user_id IS NOT NULL)
GROUP BY user_id HAVING distinct_profiles > 1"""
