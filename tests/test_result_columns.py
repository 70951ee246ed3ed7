"""Test the output schema of every query that has no reference SQL."""

import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendfeed.cli import QUERIES
from tests.test_queries_against_sql import CASES

LOAN_SCHEMA = (
    "loan_id string, file_date date, get_otp date, login_otp_sent date, login_otp_validated date, "
    "loan_account_details_filled date, kfs_agree_cta_clicked date, loan_summary_page_view date, "
    "loan_summary_page_proceedcta date, consent_otp_sent date, consent_otp_validated date, bookings date, "
    "booked_amount double, booked_status string, booking_timestamp timestamp_ntz"
)
SNAPSHOT_SCHEMA = (
    "account_num string, user_id bigint, total_spends double, number_of_transactions int, "
    "emi_prop_decile_count int, file_date date"
)
EXPECTED_SCHEMAS = {
    "spend_backlog_job": SNAPSHOT_SCHEMA,
    "spend_snapshot_job": SNAPSHOT_SCHEMA,
    "spend_snapshot_restart": (
        "file_date date, total_users bigint, users_in_excel bigint, transactions bigint, total_spends double"
    ),
    "loan_progress_export": (
        "identity bigint, batch_no bigint, loans bigint, loan_id string, stage_no int, stage_date date, "
        "latest_status string"
    ),
    "profile_batch_preview": "batch_no bigint, profiles int, body string",
    "profile_export_job": (
        "batch_no bigint, identity bigint, type string, eligible_spend double, eligible_txns int, prop_decile int"
    ),
    "profile_export_restart": (
        "identity bigint, eligible_spend double, eligible_txns int, prop_decile int, snapshot_rows bigint, "
        "times_received bigint"
    ),
    "profile_upload_remote": "batch_no bigint, profiles int, tries int, status string",
    "snapshot_to_profiles_job": "identity bigint, eligible_spend double, eligible_txns int, prop_decile int",
    "customer_sheet_scan": f"path string, sheet_no int, row_no int, {LOAN_SCHEMA}",
    "header_mapping": "path string, sheet_no int, column_no int, header string, column_name string, collides boolean",
    "loan_workbook_validation": "path string, file_date date, verdict string",
    "passthrough_columns": "path string, sheet_no int, row_no int, column_name string, cell_text string",
    "sheet_routing": "path string, sheet_no int, sheet_name string, route string, data_rows bigint",
    "txn_workbook_scan": (
        "path string, sheet_no int, sheet_name string, row_no int, account_num string, amount double, decile int"
    ),
    "txn_workbook_validation": "path string, file_date date, verdict string, is_newest boolean",
    "funnel_sheet_load": (
        "source string, file_date date, visits bigint, get_otp bigint, bookings bigint, booked_amount double"
    ),
    "late_sheet_backfill": "loan_id string, file_date date, stored_rows bigint, rebuilt_rows bigint",
    "late_workbook_backfill": "loan_id string, file_date date, stored_rows bigint, rebuilt_rows bigint",
    "loan_delivery_withdrawal": (
        "table_name string, row_id bigint, sheet_id bigint, row_key string, file_date date, change string"
    ),
    "loan_funnel_first_run": LOAN_SCHEMA,
    "loan_funnel_job": LOAN_SCHEMA,
    "loan_funnel_restart": (
        "file_date date, customer_stage_rows bigint, loans bigint, funnel_stage_rows bigint, "
        "last_processed_date date"
    ),
    "stage_schema_evolution": (
        "table_name string, row_key string, file_date date, column_name string, column_type string, "
        "number_value double, time_value timestamp_ntz, text_value string"
    ),
    "departed_user_erasure": "table_name string, file_date date, erased_rows bigint, kept_rows bigint",
    "named_tables_job": "table_name string, file_date date, row_count bigint, distinct_keys bigint, amount double",
    "stream_loan_workbooks": LOAN_SCHEMA,
    "stream_txn_workbooks": (
        "file_date date, account_num string, total_spends double, number_of_transactions bigint, "
        "emi_prop_decile_count int"
    ),
    "header_drift": (
        "route string, column_name string, first_seen date, last_seen date, sheets bigint, spellings bigint, "
        "known boolean"
    ),
    "txn_name_date_audit": "path string, file_date date, arrived_on date, doubt string",
    "approx_active_accounts": "file_date date, accounts_day bigint, accounts_7d bigint, accounts_to_date bigint",
    "approx_amount_quantiles": "decile int, transactions bigint, p50 double, p90 double, p99 double",
    "approx_funnel_reach": "source string, stage_no int, customers bigint",
    "approx_spend_deciles": "account_num string, total_spends double, lender_decile int, spend_decile int",
    "booking_propensity": "loan_id string, first_date date, split string, booked boolean, probability double",
    "heavy_accounts": "account_num string, estimated_rows bigint",
    "missing_decile_estimate": "account_num string, known_decile int, split string, estimate double",
    "spend_segments": "account_num string, log_count double, log_ticket double, segment int",
    "weekly_spend_forecast": "account_num string, last_week_spend double, actual_spend double, forecast double",
}


def test_every_query_has_expected_schema_or_reference_sql():
    assert sorted([*EXPECTED_SCHEMAS, *[case.id for case in CASES]]) == sorted(QUERIES)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_result_matches_expected_schema(results, name):
    expected = to_arrow_schema(StructType.fromDDL(EXPECTED_SCHEMAS[name]))
    for result in results(QUERIES[name]).values():
        assert (result.schema.names, result.schema.types) == (
            expected.names,
            expected.types,
        )
