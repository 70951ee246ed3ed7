"""The results of ``lendfeed.queries.spend_reports`` in DuckDB's SQL."""

from lendfeed.queries.shared_sql import (
    TRANSACTIONS_CTE,
    to_money_sql,
    finite_or_zero_sql,
    strip_sql,
)

_ACCOUNT_DAYS_CTE = f"""
days AS (
    SELECT account_num, file_date, max({finite_or_zero_sql("total_spends")}) AS total_spends, max({to_money_sql("total_spends")}) AS spend,
           coalesce(max(number_of_transactions), 0) > 0 AS active, max(emi_prop_decile_count) AS decile
    FROM snapshot_history WHERE account_num IS NOT NULL GROUP BY account_num, file_date),
scored AS (SELECT * FROM days WHERE decile BETWEEN 1 AND 10)"""

_WEEKS_CTE = """
weeks AS (
    SELECT account_num, date_trunc('week', file_date)::DATE AS week_start, arg_max(decile, file_date) AS decile
    FROM scored GROUP BY ALL)"""

UNMAPPED_ACCOUNTS = f"""
WITH {TRANSACTIONS_CTE},
unmapped AS (
    SELECT account_num, count(*) AS transactions, sum(amount)::DOUBLE AS total_spends, min(file_date) AS first_date,
           max(file_date) AS last_date
    FROM transactions ANTI JOIN account_map USING (account_num) WHERE account_num IS NOT NULL GROUP BY account_num)
SELECT u.*, min(m.account_num) AS likely_account
FROM unmapped u LEFT JOIN account_map m
  ON nullif(ltrim({strip_sql("u.account_num")}, '0'), '') = ltrim({strip_sql("m.account_num")}, '0')
GROUP BY ALL"""

SPEND_RECONCILIATION = f"""
WITH {TRANSACTIONS_CTE},
matched AS (
    SELECT *, (SELECT count(*) FROM account_map m WHERE m.account_num = t.account_num) AS mappings
    FROM transactions t WHERE file_date IS NOT NULL)
SELECT file_date, count(*) AS delivered_rows, sum(amount)::DOUBLE AS delivered_spend,
       sum(if(mappings > 0, amount, 0))::DOUBLE AS mapped_spend,
       sum(if(account_num IS NULL, amount, 0))::DOUBLE AS no_account_spend,
       sum(if(account_num IS NOT NULL AND mappings = 0, amount, 0))::DOUBLE AS unmapped_spend,
       sum(amount * mappings)::DOUBLE AS snapshot_spend
FROM matched GROUP BY file_date"""

ACCOUNT_MAP_AUDIT = """
SELECT account_num, user_id, count(*) AS copies,
       if(account_num IS NULL, 0, count(user_id) OVER (PARTITION BY account_num)) AS users_of_account,
       if(user_id IS NULL, 0, count(account_num) OVER (PARTITION BY user_id)) AS accounts_of_user,
       coalesce(account_num LIKE ' %' OR account_num LIKE '% ', false) AS padded
FROM account_map GROUP BY account_num, user_id
QUALIFY account_num IS NULL OR user_id IS NULL OR padded OR greatest(copies, users_of_account, accounts_of_user) > 1"""

LINKED_ACCOUNT_GROUPS = """
WITH RECURSIVE
neighbours AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM account_map a JOIN account_map b USING (account_num)),
reached(user_id, least_account) AS (
    SELECT user_id, min(account_num) FROM account_map GROUP BY user_id
    UNION
    SELECT other, least_account FROM reached JOIN neighbours USING (user_id)),
members AS (
    SELECT account_num, coalesce(min(least_account), account_num) AS group_account
    FROM account_map LEFT JOIN reached USING (user_id) WHERE account_num IS NOT NULL GROUP BY account_num),
sizes AS (
    SELECT group_account, count(DISTINCT account_num) AS accounts, count(DISTINCT user_id) AS users
    FROM members JOIN account_map USING (account_num) GROUP BY group_account)
SELECT account_num, group_account, accounts, users FROM members JOIN sizes USING (group_account)"""

TXN_CELL_QUALITY = f"""
WITH {TRANSACTIONS_CTE}
SELECT sheet_id, count(*) AS row_count, count(*) FILTER (coalesce(account_num, '') = '') AS no_account,
       count(*) FILTER (read_amount IS NULL) AS bad_amount, count(*) FILTER (read_decile IS NULL) AS bad_decile,
       count(*) FILTER (amount < 0) AS negative_amount,
       count(*) FILTER (read_decile IS NOT NULL AND decile NOT BETWEEN 1 AND 10) AS odd_decile,
       count(*) - count(DISTINCT (mt_acct, txn_amount, emi_prop_decile)) AS repeated_rows
FROM transactions GROUP BY sheet_id"""

RESENT_SHEETS = """
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id) AS line_count,
           dense_rank() OVER (ORDER BY mt_acct, txn_amount, emi_prop_decile) AS line
    FROM (SELECT DISTINCT sheet_id, mt_acct, txn_amount, emi_prop_decile FROM txn_rows))
SELECT later.sheet_id, earlier.sheet_id AS earlier_sheet_id, later.line_count, count(*) AS shared_lines
FROM lines later JOIN lines earlier ON later.line = earlier.line AND earlier.sheet_id < later.sheet_id
GROUP BY 1, 2, 3 HAVING count(*) * 10 >= later.line_count * 9"""

DELIVERY_CALENDAR = """
WITH feeds AS (
    SELECT 'txn' AS feed, file_date, sheet_id, received_at FROM txn_rows
    UNION ALL SELECT 'loan', file_date, sheet_id, received_at FROM loan_rows
    UNION ALL SELECT 'funnel', file_date, sheet_id, received_at FROM funnel_rows),
days AS (
    SELECT feed, unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM feeds GROUP BY feed
    UNION SELECT feed, file_date FROM feeds WHERE file_date IS NULL)
SELECT d.feed, d.file_date, count(DISTINCT sheet_id) AS sheets, count(sheet_id) AS row_count,
       min(received_at) AS first_received_at, (min(received_at)::DATE - d.file_date)::INTEGER AS days_to_arrive
FROM days d LEFT JOIN feeds f ON d.feed = f.feed AND d.file_date IS NOT DISTINCT FROM f.file_date
GROUP BY d.feed, d.file_date"""

ROLLING_SPEND = f"""
WITH {_ACCOUNT_DAYS_CTE}
SELECT account_num, file_date, spend::DOUBLE AS day_spend,
       (sum(spend) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS spend_7d,
       (sum(spend) OVER (timeline RANGE INTERVAL 29 DAYS PRECEDING))::DOUBLE AS spend_30d,
       (sum(active::INTEGER) OVER (timeline RANGE INTERVAL 29 DAYS PRECEDING))::INTEGER AS active_days_30d
FROM days WINDOW timeline AS (PARTITION BY account_num ORDER BY file_date)"""

TOP_SPENDERS_BY_DECILE = f"""
WITH {_ACCOUNT_DAYS_CTE}
SELECT file_date, decile,
       (row_number() OVER (PARTITION BY file_date, decile ORDER BY total_spends DESC, account_num))::INTEGER AS place,
       account_num, total_spends
FROM scored WHERE total_spends > 0 QUALIFY place <= 10"""

DORMANT_ACCOUNTS = f"""
WITH {_ACCOUNT_DAYS_CTE}
SELECT account_num, max(file_date) FILTER (active) AS last_active_date,
       (max(file_date) - last_active_date)::INTEGER AS idle_days, (count(*) FILTER (active))::INTEGER AS active_days
FROM days GROUP BY account_num
HAVING max(file_date) = (SELECT max(file_date) FROM snapshot_history) AND idle_days >= 14"""

DECILE_PERIODS = f"""
WITH {_ACCOUNT_DAYS_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_num ORDER BY file_date)
            - row_number() OVER (PARTITION BY account_num, decile ORDER BY file_date) AS run
    FROM scored)
SELECT account_num, min(file_date) AS valid_from, decile, max(file_date) AS last_seen,
       lead(min(file_date)) OVER (PARTITION BY account_num ORDER BY min(file_date)) AS valid_to,
       count(*)::INTEGER AS days_seen
FROM runs GROUP BY account_num, decile, run"""

DECILE_MIGRATION = f"""
WITH {_ACCOUNT_DAYS_CTE}, {_WEEKS_CTE}
SELECT b.week_start, a.decile AS from_decile, b.decile AS to_decile, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY b.week_start, a.decile) AS share
FROM weeks a JOIN weeks b ON a.account_num = b.account_num AND b.week_start = a.week_start + 7
GROUP BY 1, 2, 3"""

DECILE_DRIFT = f"""
WITH {_ACCOUNT_DAYS_CTE}, {_WEEKS_CTE},
shares AS (
    SELECT week_start, band, (count(*) FILTER (decile = band) + 0.5::DOUBLE) / (count(*) + 5) AS share
    FROM (SELECT *, unnest(range(1, 11)) AS band FROM weeks) GROUP BY ALL),
drift AS (
    SELECT b.week_start, sum((b.share - a.share) * ln(b.share / a.share)) AS stability_index
    FROM shares a JOIN shares b ON a.band = b.band AND b.week_start = a.week_start + 7 GROUP BY 1)
SELECT week_start, count(*) AS accounts, sum(decile)::DOUBLE / count(*) AS mean_decile, stability_index
FROM weeks LEFT JOIN drift USING (week_start) GROUP BY week_start, stability_index"""

SPEND_SPIKES = f"""
WITH {_ACCOUNT_DAYS_CTE}
SELECT d.account_num, d.file_date, d.spend::DOUBLE AS day_spend, sum(e.spend)::DOUBLE / count(*) AS usual_spend
FROM days d JOIN days e ON d.account_num = e.account_num AND d.file_date - e.file_date BETWEEN 1 AND 28
WHERE e.spend > 0
GROUP BY d.account_num, d.file_date, d.spend HAVING count(*) >= 5 AND d.spend * count(*) > 10 * sum(e.spend)"""

SNAPSHOT_POPULATION_CHANGES = f"""
WITH {_ACCOUNT_DAYS_CTE},
dates AS (
    SELECT file_date, count(*) AS accounts, lag(file_date) OVER (ORDER BY file_date) AS date_before,
           lag(count(*)) OVER (ORDER BY file_date) AS accounts_before
    FROM days GROUP BY file_date),
compared AS (
    SELECT *, (SELECT count(*) FROM days a JOIN days b USING (account_num)
               WHERE a.file_date = d.date_before AND b.file_date = d.file_date) AS stayed
    FROM dates d)
SELECT file_date, accounts, if(date_before IS NULL, 0, accounts - stayed) AS opened,
       coalesce(accounts_before - stayed, 0) AS closed
FROM compared"""
