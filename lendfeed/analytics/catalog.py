"""Registry of reports that depend only on warehouse tables. Maps each name to its function and input tables."""

from lendfeed.analytics import (
    blind_spots,
    bookings,
    funnel,
    loan_audits,
    models,
    sketches,
    spend,
)
from lendfeed.operators import gate, snapshots

REPORTS = {
    "snapshot_coverage": (snapshots.coverage, "snapshot_history"),
    "snapshot_population_changes": (spend.population_changes, "snapshot_history"),
    "rolling_spend": (spend.rolling_spend, "snapshot_history"),
    "top_spenders_by_decile": (spend.top_spenders, "snapshot_history"),
    "dormant_accounts": (spend.dormant_accounts, "snapshot_history"),
    "spend_spikes": (spend.spend_spikes, "snapshot_history"),
    "decile_periods": (spend.decile_periods, "snapshot_history"),
    "decile_migration": (spend.decile_migration, "snapshot_history"),
    "decile_drift": (spend.decile_drift, "snapshot_history"),
    "weekly_spend_forecast": (models.forecast_weekly_spend, "snapshot_history"),
    "profile_overwrite_conflicts": (
        blind_spots.overwritten_profiles,
        "active_snapshot",
    ),
    "latest_loan_status": (gate.latest_statuses, "loan_stage"),
    "final_status_mismatches": (blind_spots.final_status_mismatches, "loan_stage"),
    "funnel_conversion": (funnel.conversion, "loan_stage"),
    "funnel_daily_position": (funnel.daily_position, "loan_stage"),
    "approx_funnel_reach": (sketches.funnel_reach, "loan_stage"),
    "stalled_loans": (funnel.stalled_loans, "loan_stage"),
    "stage_durations": (funnel.stage_durations, "loan_stage"),
    "stage_order_violations": (funnel.order_violations, "loan_stage"),
    "booking_cohorts": (funnel.booking_cohorts, "loan_stage"),
    "booking_chance_by_stage": (funnel.booking_chances, "loan_stage"),
    "booking_propensity": (models.booking_propensity, "loan_stage"),
    "booking_totals": (bookings.booking_totals, "loan_stage"),
    "approval_turnaround": (bookings.approval_turnaround, "loan_stage"),
    "source_attribution": (bookings.source_attribution, "loan_stage"),
    "split_loan_keys": (loan_audits.split_loan_keys, "loan_stage"),
    "funnel_reconciliation": (
        loan_audits.funnel_reconciliation,
        "funnel_stage",
        "loan_stage",
    ),
    "spend_at_application": (
        bookings.spend_at_application,
        "loan_stage",
        "snapshot_history",
    ),
    "decile_booking_lift": (
        bookings.decile_booking_lift,
        "loan_stage",
        "snapshot_history",
    ),
}
