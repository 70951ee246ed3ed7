"""The results of ``lendfeed.queries.loan_reports`` in DuckDB's SQL."""

from lendfeed.queries.shared_sql import (
    CUSTOMER_ROWS_CTE,
    LATEST_FIRST_ORDER,
    LATEST_STATUSES_CTE,
    to_money_sql,
    render_per_stage,
    strip_sql,
)

_AS_OF_DATE = "(SELECT max(file_date) FROM loan_stage)"
_STAGE_SELECT_TEMPLATE = "SELECT loan_id, source, {no} AS stage_no, '{name}' AS stage, {name} AS reached_on FROM loans"

_LOANS_CTE = f"""
loans AS (
    SELECT loan_id, min(file_date) AS first_date, min({strip_sql("source")}) AS source,
           min({strip_sql("customer_id")}) AS customer, {render_per_stage("min({name}) AS {name}")},
           max(booked_amount) FILTER (isfinite(booked_amount)) AS amount,
           bool_or(upper(booked_status) = 'APPROVED') AS approved
    FROM loan_stage GROUP BY loan_id),
steps AS (
    SELECT *, lag(reached_on) OVER (PARTITION BY loan_id ORDER BY stage_no) AS previous_on
    FROM ({render_per_stage(_STAGE_SELECT_TEMPLATE, " UNION ALL ")}))"""

# One row per loan per day, from its first report through the as-of date.
_POSITIONS_CTE = f"""{_LOANS_CTE},
positions AS (
    SELECT loan_id, source, day, greatest(0, {render_per_stage("if({name} <= day, {no}, 0)")}) AS stage_no
    FROM (SELECT *, unnest(generate_series(first_date, {_AS_OF_DATE}, INTERVAL 1 DAY))::DATE AS day FROM loans))"""

FUNNEL_CONVERSION = f"""
WITH {_LOANS_CTE}
SELECT source, stage_no, stage, count(*) AS loans, count(reached_on) AS reached,
       count(reached_on) / count(*) AS overall_rate,
       count(reached_on - previous_on) / nullif(count(previous_on), 0) AS step_rate
FROM steps GROUP BY ALL"""

STALLED_LOANS = f"""
WITH {_LOANS_CTE}, {LATEST_STATUSES_CTE}
SELECT loan_id, max(stage_no) AS stage_no, arg_max(stage, stage_no) AS stage, max(reached_on) AS last_progress_date,
       ({_AS_OF_DATE} - max(reached_on))::INTEGER AS idle_days
FROM steps JOIN latest USING (loan_id) WHERE reached_on IS NOT NULL AND latest_status IS NULL
GROUP BY loan_id HAVING max(steps.stage_no) < 10 AND idle_days >= 7"""

STAGE_DURATIONS = f"""
WITH {_LOANS_CTE}
SELECT source, stage_no, len(waits) AS loans, list_avg(waits) AS mean_days,
       waits[(len(waits) + 1) // 2]::INTEGER AS median_days, waits[(9 * len(waits) + 9) // 10]::INTEGER AS p90_days
FROM (SELECT source, stage_no, list_sort(list(reached_on - previous_on)) AS waits
      FROM steps WHERE reached_on >= previous_on GROUP BY ALL)"""

BOOKING_COHORTS = f"""
WITH {_LOANS_CTE},
weeks AS (
    SELECT *, unnest(generate_series(0, ({_AS_OF_DATE} - cohort_week) // 7))::INTEGER AS week_no
    FROM (SELECT date_trunc('week', first_date)::DATE AS cohort_week, bookings FROM loans))
SELECT cohort_week, week_no, count(*) AS loans, count(*) FILTER (bookings <= cohort_week + 7 * week_no + 6) AS booked,
       booked / count(*) AS booked_rate
FROM weeks GROUP BY cohort_week, week_no"""

FUNNEL_DAILY_POSITION = f"""
WITH {_POSITIONS_CTE},
grid AS (SELECT day, unnest(range(11))::INTEGER AS stage_no FROM (SELECT DISTINCT day FROM positions)),
moved AS (
    SELECT *, stage_no IS DISTINCT FROM lag(stage_no) OVER (PARTITION BY loan_id ORDER BY day) AS is_new
    FROM positions)
SELECT day AS as_of_date, stage_no, count(loan_id) AS loans, count(*) FILTER (is_new) AS entered
FROM grid LEFT JOIN moved USING (day, stage_no) GROUP BY ALL"""

STAGE_ORDER_VIOLATIONS = f"""
WITH {_LOANS_CTE}
SELECT loan_id, stage_no, if(reached_on IS NULL, 'skipped', 'out_of_order') AS problem, reached_on AS stage_date,
       min(reached_on) OVER (PARTITION BY loan_id ORDER BY stage_no
                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_date
FROM steps QUALIFY later_date < coalesce(reached_on, 'infinity'::DATE)"""

BOOKING_CHANCE_BY_STAGE = f"""
WITH RECURSIVE {_POSITIONS_CTE},
moves AS (
    SELECT a.source, a.stage_no, b.stage_no AS target,
           sum(count(*)) OVER (PARTITION BY a.source, a.stage_no) AS total, count(*) / total AS share
    FROM positions a JOIN positions b ON a.loan_id = b.loan_id AND b.day = a.day + 1 GROUP BY 1, 2, 3),
walk(source, origin, moves, day, place, chance) AS (
    SELECT DISTINCT source, stage_no, total::BIGINT, 0, stage_no, 1::DOUBLE FROM moves WHERE stage_no < 10
    UNION ALL
    SELECT w.source, origin, w.moves, day + 1, coalesce(target, place), sum(chance * coalesce(share, 1))
    FROM walk w LEFT JOIN moves m ON w.source IS NOT DISTINCT FROM m.source AND m.stage_no = place
    WHERE day < 30 GROUP BY 1, 2, 3, 4, 5)
SELECT source, origin AS stage_no, moves, sum(if(place = 10, chance, 0)) AS chance
FROM walk WHERE day = 30 GROUP BY ALL"""

BOOKING_TOTALS = f"""
WITH {_LOANS_CTE},
levels AS (
    SELECT *, unnest(['source_week', 'source', 'week', 'all']) AS level FROM loans WHERE bookings IS NOT NULL)
SELECT level, if(level LIKE 'source%', source, NULL) AS source,
       if(level LIKE '%week', date_trunc('week', bookings)::DATE, NULL) AS week_start,
       count(*) AS loans, count(*) FILTER (approved) AS approved_loans, sum({to_money_sql("amount")})::DOUBLE AS booked_amount
FROM levels GROUP BY 1, 2, 3"""

SOURCE_ATTRIBUTION = f"""
WITH named AS (
    SELECT {strip_sql("source")} AS source, {strip_sql("customer_id")} AS customer, file_date, bookings FROM loan_stage),
touches AS (
    SELECT customer, source, min(file_date) AS day FROM named WHERE source <> '' AND customer <> ''
    GROUP BY customer, source QUALIFY day <= min(min(bookings)) OVER (PARTITION BY customer)),
ranked AS (
    SELECT source, row_number() OVER (PARTITION BY customer ORDER BY day, source) AS place,
           count(*) OVER (PARTITION BY customer) AS total
    FROM touches)
SELECT source, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = total) AS last_touch,
       sum(1 / total) AS equal_credit
FROM ranked GROUP BY source"""

SPEND_AT_APPLICATION = f"""
WITH {_LOANS_CTE},
metrics AS (
    SELECT user_id::VARCHAR AS customer, file_date, sum(spend)::DOUBLE AS total_spends, max(decile) AS decile
    FROM (SELECT user_id, file_date, account_num, max({to_money_sql("total_spends")}) AS spend,
                 max(coalesce(emi_prop_decile_count, 0)) AS decile
          FROM snapshot_history GROUP BY ALL)
    GROUP BY ALL)
SELECT loan_id, first_date, bookings IS NOT NULL AS booked, file_date AS snapshot_date, total_spends, decile
FROM loans l ASOF LEFT JOIN metrics m ON l.customer = m.customer AND l.first_date > m.file_date"""

DECILE_BOOKING_LIFT = f"""
SELECT if(decile BETWEEN 1 AND 10, decile, NULL) AS decile, count(*) AS loans, count(*) FILTER (booked) AS booked_loans,
       booked_loans / count(*) AS booked_rate,
       booked_rate / nullif(sum(count(*) FILTER (booked)) OVER () / sum(count(*)) OVER (), 0) AS lift
FROM ({SPEND_AT_APPLICATION}) GROUP BY 1"""

APPROVAL_TURNAROUND = f"""
WITH {_LOANS_CTE}, {LATEST_STATUSES_CTE},
reported AS (SELECT loan_id, upper(booked_status) AS status, min(file_date) AS day FROM loan_stage GROUP BY ALL)
SELECT source, count(*) AS booked_loans, count(a.day) AS approved_loans,
       sum(a.day - b.day)::DOUBLE / count(a.day) AS mean_days_to_approval,
       count(*) FILTER (latest_status = 'BOOKED') AS waiting_loans,
       min(b.day) FILTER (latest_status = 'BOOKED') AS waiting_since
FROM reported b JOIN loans USING (loan_id) JOIN latest USING (loan_id)
LEFT JOIN reported a ON a.loan_id = b.loan_id AND a.status = 'APPROVED' AND a.day >= b.day
WHERE b.status = 'BOOKED' GROUP BY source"""

FUNNEL_RECONCILIATION = f"""
WITH r AS (
    SELECT {strip_sql("source")} AS source, file_date, max(get_otp) AS otp, max(bookings) AS booked, true AS present
    FROM funnel_stage GROUP BY 1, 2),
c AS (
    SELECT {strip_sql("source")} AS source, file_date, count(DISTINCT loan_id) FILTER (get_otp IS NOT NULL) AS otp,
           count(DISTINCT loan_id) FILTER (bookings IS NOT NULL) AS booked
    FROM loan_stage WHERE source IS NOT NULL GROUP BY 1, 2)
SELECT source, file_date, r.otp AS reported_get_otp, r.booked AS reported_bookings,
       coalesce(c.otp, 0) AS counted_get_otp, coalesce(c.booked, 0) AS counted_bookings,
       CASE WHEN c.otp IS NULL THEN 'reported_only' WHEN present IS NULL THEN 'counted_only'
            WHEN r.otp = c.otp AND r.booked = c.booked THEN 'match' ELSE 'differs' END AS outcome
FROM r FULL JOIN c USING (source, file_date)"""

STATUS_TRANSITIONS = f"""
WITH {CUSTOMER_ROWS_CTE},
reports AS (
    SELECT loan_id, file_date, upper(booked_status) AS status FROM customer_rows
    QUALIFY row_number() OVER (PARTITION BY loan_id, file_date ORDER BY {LATEST_FIRST_ORDER}) = 1)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions, count(DISTINCT a.loan_id) AS loans,
       avg(b.file_date - a.file_date) AS mean_days
FROM reports a ASOF JOIN reports b ON a.loan_id = b.loan_id AND a.file_date < b.file_date
GROUP BY ALL"""

SPLIT_LOAN_KEYS = f"""
SELECT *, first_value(loan_id) OVER (pair ORDER BY row_count DESC, loan_id) AS main_loan_id
FROM (SELECT lower({strip_sql("source")}) AS plain_source,
             ltrim(regexp_replace({strip_sql("customer_id")}, '[.]0$', ''), '0') AS plain_customer,
             loan_id, count(*) AS row_count
      FROM loan_stage WHERE source IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
WINDOW pair AS (PARTITION BY plain_source, plain_customer)
QUALIFY count(*) OVER pair > 1"""
