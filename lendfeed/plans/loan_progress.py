"""Export each user's loan funnel progress to the engagement service, so that campaigns can target users by stage."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from lendfeed.functions.text import strip
from lendfeed.operators.final_funnel import first_stage_dates
from lendfeed.operators.gate import latest_report
from lendfeed.operators.joins import join_lookup
from lendfeed.plans.profile_export import ExportOptions, ExportReport, export_profiles
from lendfeed.schemas import STAGES
from lendfeed.sinks.receivers import Receiver
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class ProgressExport(NamedTuple):
    report: ExportReport
    loans_without_user: int


def export_loan_progress(
    warehouse: Warehouse,
    account_map: DataFrame,
    receiver: Receiver,
    options: ExportOptions = ExportOptions(),
) -> ProgressExport:
    """Export one profile per user with a loan: their loan count, and the stage and status of their current loan.

    The current loan is the most recently reported one. Ties are broken by highest funnel stage, then highest loan ID.
    """
    current_loan = F.max(
        struct("file_date", "stage_no", "loan_id", "stage_date", "latest_status")
    ).alias("current")
    with ScratchFolder(warehouse.spark) as scratch:
        loans = scratch.keep(
            _get_highest_loan_stages(warehouse.loan_stage.read(), account_map)
        )
        unmatched_count = loans.filter(col("identity").isNull()).count()
        logger.info(
            "%d loans belong to no known user and are not sent", unmatched_count
        )
        users = (
            loans.dropna(subset="identity")
            .groupBy("identity")
            .agg(count("*").alias("loans"), current_loan)
        )
        profiles = users.select("identity", "loans", "current.*").drop("file_date")
        return ProgressExport(
            export_profiles(profiles, receiver, warehouse.export_log, options),
            unmatched_count,
        )


def _get_highest_loan_stages(stage: DataFrame, account_map: DataFrame) -> DataFrame:
    """Return each loan's highest funnel stage, or 0 if it has reached none.

    ``identity`` is the user ID that, cast to a string, matches the loan's customer ID.
    """
    customer = F.min(strip("customer_id")).alias("customer")
    loans = stage.groupBy("loan_id").agg(
        customer, latest_report().alias("latest"), *first_stage_dates()
    )
    reached_stages = [
        when(col(name).isNotNull(), stage_no)
        for stage_no, name in enumerate(STAGES, start=1)
    ]
    users = account_map.selectExpr(
        "user_id AS identity", "CAST(user_id AS STRING) AS customer"
    ).distinct()
    return join_lookup(loans, users, ["customer"]).select(
        "identity",
        "loan_id",
        "latest.file_date",
        greatest(lit(0), *reached_stages).alias("stage_no"),
        coalesce(*reversed(STAGES)).alias("stage_date"),
        col("latest.status").alias("latest_status"),
    )
