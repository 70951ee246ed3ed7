"""The results of ``lendfeed.queries.snapshots`` in DuckDB's SQL."""

from lendfeed.queries.shared_sql import TRANSACTIONS_CTE

TXN_CELL_CLEANING = f"""
WITH {TRANSACTIONS_CTE}
SELECT row_id, file_date, account_num, amount::DOUBLE AS amount, decile FROM transactions"""

ACCOUNT_ROLLUP = f"""
WITH {TRANSACTIONS_CTE}
SELECT file_date, account_num, spend::DOUBLE AS total_spends, txns AS number_of_transactions,
       decile AS emi_prop_decile_count
FROM rollups"""

DAILY_SNAPSHOTS = f"""
WITH {TRANSACTIONS_CTE},
population AS (
    SELECT *, unnest((SELECT list(DISTINCT file_date) FROM txn_rows WHERE file_date IS NOT NULL)) AS file_date
    FROM account_map)
SELECT account_num, user_id, coalesce(spend, 0)::DOUBLE AS total_spends,
       coalesce(txns, 0)::INTEGER AS number_of_transactions, coalesce(decile, -1) AS emi_prop_decile_count, file_date
FROM population LEFT JOIN rollups USING (account_num, file_date)"""

SNAPSHOT_METRIC_UPDATE = f"""
WITH {TRANSACTIONS_CTE},
newest AS (SELECT * FROM rollups QUALIFY file_date = max(file_date) OVER (PARTITION BY account_num))
SELECT s.account_num, user_id,
       if(txns IS NULL, total_spends, spend::DOUBLE) AS total_spends,
       if(txns IS NULL, number_of_transactions, txns::INTEGER) AS number_of_transactions,
       if(txns IS NULL, emi_prop_decile_count, decile) AS emi_prop_decile_count,
       if(txns IS NULL, s.file_date, n.file_date) AS file_date
FROM active_snapshot s LEFT JOIN newest n ON s.account_num = n.account_num AND n.file_date >= s.file_date"""

HISTORY_APPEND = """
SELECT * FROM active_snapshot
UNION ALL BY NAME
SELECT * FROM snapshot_history ANTI JOIN active_snapshot USING (file_date)"""

SNAPSHOT_COVERAGE = """
SELECT file_date, count(*) AS total_users, count(*) FILTER (emi_prop_decile_count >= 0) AS users_in_excel,
       count(*) FILTER (emi_prop_decile_count = -1) AS users_not_in_excel
FROM snapshot_history GROUP BY file_date"""

HISTORY_REPAIR = """
SELECT *, count(*) OVER same AS copies,
       count(DISTINCT (total_spends, number_of_transactions, emi_prop_decile_count)) OVER same > 1 AS conflicting
FROM snapshot_history
WINDOW same AS (PARTITION BY file_date, account_num, user_id)
QUALIFY row_number() OVER (same ORDER BY number_of_transactions DESC NULLS LAST, total_spends DESC NULLS LAST,
                           emi_prop_decile_count DESC NULLS LAST) = 1"""
