"""The results of ``lendfeed.queries.exports`` in DuckDB's SQL."""

from lendfeed.queries.shared_sql import to_money_sql


def _build_user_profiles_sql(snapshot_table: str) -> str:
    return f"""
    SELECT user_id AS identity, count(*) AS accounts, sum(spend)::DOUBLE AS eligible_spend,
           sum(txns)::BIGINT AS eligible_txns, max(decile) AS prop_decile
    FROM (
        SELECT user_id, account_num, max({to_money_sql("total_spends")}) AS spend,
               max(coalesce(number_of_transactions, 0)) AS txns, max(coalesce(emi_prop_decile_count, 0)) AS decile
        FROM {snapshot_table} WHERE user_id IS NOT NULL GROUP BY ALL)
    GROUP BY user_id"""


PROFILE_EXPORT_RETRIES = """
SELECT batch_no, count(*)::INTEGER AS profiles, (batch_no % 3 + 1)::INTEGER AS tries, 'sent' AS status
FROM (SELECT (row_number() OVER () + 999) // 1000 AS batch_no FROM active_snapshot) GROUP BY batch_no"""

USER_PROFILE_EXPORT = _build_user_profiles_sql("active_snapshot")

CHANGED_PROFILE_EXPORT = f"""
WITH last_day AS (SELECT * FROM snapshot_history WHERE file_date = (SELECT max(file_date) FROM snapshot_history)),
c AS ({_build_user_profiles_sql("active_snapshot")}),
p AS ({_build_user_profiles_sql("last_day")})
SELECT identity,
       CASE WHEN p.accounts IS NULL THEN 'new' WHEN c.accounts IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(c.eligible_spend, 0) AS eligible_spend, coalesce(c.eligible_txns, 0) AS eligible_txns,
       coalesce(c.prop_decile, -1) AS prop_decile
FROM c FULL JOIN p USING (identity)
WHERE c.eligible_spend IS DISTINCT FROM p.eligible_spend OR c.eligible_txns <> p.eligible_txns
   OR c.prop_decile <> p.prop_decile"""
