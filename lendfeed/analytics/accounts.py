"""Account mapping audits: unmapped spend, double-counted spend and linked accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, trim, when

from lendfeed.functions.numbers import null_to_zero
from lendfeed.functions.text import strip, strip_leading_zeros
from lendfeed.operators.components import EDGES_PER_TASK, connected_components
from lendfeed.operators.joins import join_lookup
from lendfeed.operators.transactions import roll_up_accounts
from lendfeed.sources.scratch import materialize


def _count_account_mappings(account_map: DataFrame) -> DataFrame:
    return account_map.groupBy("account_num").agg(count("*").alias("mapping_rows"))


def unmapped_accounts(transactions: DataFrame, account_map: DataFrame) -> DataFrame:
    """Return unmapped accounts with transactions, suggesting a match that ignores whitespace and leading zeros."""
    match_key = strip_leading_zeros(strip("account_num")).alias("loose_form")
    mapped = _count_account_mappings(account_map)
    candidates = mapped.groupBy(match_key).agg(
        F.min("account_num").alias("likely_account")
    )
    # Union and aggregate instead of using an anti-join. Spark would push the anti-join below the aggregation, and
    # could then sort all rows of a pooled account in one task.
    unmapped = (
        transactions.unionByName(mapped, allowMissingColumns=True)
        .filter(col("account_num").isNotNull())
        .groupBy("account_num")
        .agg(
            count("*").alias("transactions"),
            F.sum("amount").cast("double").alias("total_spends"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
            F.max("mapping_rows").alias("mapping_rows"),
        )
        .filter(col("mapping_rows").isNull())
    )
    matched = join_lookup(
        unmapped.select("*", match_key),
        candidates.filter(col("loose_form") != ""),
        ["loose_form"],
    )
    return matched.drop("mapping_rows", "loose_form")


def spend_reconciliation(transactions: DataFrame, account_map: DataFrame) -> DataFrame:
    """Reconcile delivered spend with the snapshot total per date, split into mapped, no-account and unmapped spend."""
    spend = col("total_spends")
    mapping_rows = col("mapping_rows")
    account = col("account_num")

    def sum_or_zero(amount: Column, name: str) -> Column:
        return null_to_zero(F.sum(amount)).cast("double").alias(name)

    rollups = roll_up_accounts(transactions.filter(col("file_date").isNotNull()))
    return (
        join_lookup(rollups, _count_account_mappings(account_map), ["account_num"])
        .groupBy("file_date")
        .agg(
            F.sum("number_of_transactions").alias("delivered_rows"),
            sum_or_zero(spend, "delivered_spend"),
            sum_or_zero(when(mapping_rows.isNotNull(), spend), "mapped_spend"),
            sum_or_zero(when(account.isNull(), spend), "no_account_spend"),
            sum_or_zero(
                when(account.isNotNull() & mapping_rows.isNull(), spend),
                "unmapped_spend",
            ),
            sum_or_zero(spend * mapping_rows, "snapshot_spend"),
        )
    )


def audit_account_map(account_map: DataFrame) -> DataFrame:
    """Return account-user pairs that are incomplete, space-padded, duplicated or not one-to-one."""
    pairs = account_map.groupBy("account_num", "user_id").agg(
        count("*").alias("copies")
    )

    def count_values_per_key(key_col: str, value_col: str, name: str) -> DataFrame:
        """Count non-null values per key. Only keys with multiple pairs are returned, to keep the lookup small."""
        counts = pairs.groupBy(key_col).agg(
            count(value_col).alias(name), count("*").alias("pairs")
        )
        return counts.filter(col("pairs") > 1).drop("pairs")

    audited = join_lookup(
        pairs,
        count_values_per_key("account_num", "user_id", "users_of_account"),
        ["account_num"],
    )
    audited = join_lookup(
        audited,
        count_values_per_key("user_id", "account_num", "accounts_of_user"),
        ["user_id"],
    )
    is_incomplete = col("account_num").isNull() | col("user_id").isNull()
    default_count = (~is_incomplete).cast("long")
    audited = audited.withColumns(
        {
            "users_of_account": coalesce("users_of_account", default_count),
            "accounts_of_user": coalesce("accounts_of_user", default_count),
            "padded": ~trim("account_num").eqNullSafe(col("account_num")),
        }
    )
    has_duplicate_key = greatest("copies", "users_of_account", "accounts_of_user") > 1
    return audited.filter(is_incomplete | has_duplicate_key | col("padded"))


def linked_account_groups(
    account_map: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each account to its connected component: all accounts transitively linked by shared users.

    Each user's accounts are first grouped under their minimum account number, the hub. Only an account shared by
    multiple users can link two hubs, so the iterative algorithm runs on a graph much smaller than the map.
    """
    mappings = account_map.filter(col("account_num").isNotNull())
    hubs = mappings.dropna().groupBy("user_id").agg(F.min("account_num").alias("hub"))
    # Count each user once, on their hub account.
    hub_edges = materialize(
        join_lookup(mappings.distinct(), hubs, ["user_id"])
        .groupBy("account_num", coalesce("hub", "account_num").alias("hub"))
        .agg(count_if(col("account_num") == col("hub")).alias("users"))
    )
    accounts = hub_edges.groupBy("account_num").agg(
        F.min("hub").alias("node"), F.sum("users").alias("users")
    )
    edges = join_lookup(hub_edges, accounts.drop("users"), ["account_num"]).filter(
        col("node") != col("hub")
    )
    components = connected_components(
        edges.select("node", "hub").toDF("a", "b"), edges_per_task
    )

    members = join_lookup(accounts, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        F.min("account_num").alias("group_account"),
        count("*").alias("accounts"),
        F.sum("users").alias("users"),
    )
    return join_lookup(
        members.select("account_num", "component"), groups, ["component"]
    ).drop("component")
