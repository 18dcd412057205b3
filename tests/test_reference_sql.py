"""Every job with a plain-SQL statement returns the same rows as DuckDB."""

import pytest

from innsight.plans import jobs
from innsight.plans import reference_sql as sql
from sql_check import diff

CASES = {
    "hotel_snapshot": sql.HOTEL_SNAPSHOT_SQL,
    "guest_snapshot": sql.GUEST_SNAPSHOT_SQL,
    "room_snapshot": sql.ROOM_SNAPSHOT_SQL,
    "service_snapshot": sql.SERVICE_SNAPSHOT_SQL,
    "booking_snapshot": sql.BOOKING_SNAPSHOT_SQL,
    "booking_detail_snapshot": sql.BOOKING_DETAIL_SNAPSHOT_SQL,
    "guest_service_snapshot": sql.GUEST_SERVICE_SNAPSHOT_SQL,
    "cleanse_guest": sql.CLEANSED_GUESTS_SQL,
    "surrogate_keys": sql.SURROGATE_GUEST_KEYS_SQL,
    "dim_guest": sql.INITIAL_GUEST_DIMENSION_SQL,
    "dim_hotel": sql.INITIAL_HOTEL_DIMENSION_SQL,
    "dim_room": sql.INITIAL_ROOM_DIMENSION_SQL,
    "dim_facility": sql.INITIAL_FACILITY_DIMENSION_SQL,
    "fact_booking_room": sql.INITIAL_ROOM_FACT_SQL,
    "fact_facility_booking": sql.INITIAL_FACILITY_FACT_SQL,
    "scd1_guest": sql.MERGED_GUEST_DIMENSION_SQL,
    "scd1_hotel": sql.MERGED_HOTEL_DIMENSION_SQL,
    "scd1_facility": sql.MERGED_FACILITY_DIMENSION_SQL,
    "scd2_expire": sql.EXPIRED_ROOM_DIMENSION_SQL,
    "scd2_room": sql.ROOM_HISTORY_SQL,
    "fact_booking_room_delta": sql.ROOM_FACT_DELTA_SQL,
    "fact_facility_delta": sql.FACILITY_FACT_DELTA_SQL,
    "initial_load": sql.TABLE_ROWS_AFTER_INITIAL_SQL,
    "incremental_load": sql.TABLE_ROWS_AFTER_INCREMENTAL_SQL,
    "load_counts": sql.INCREMENTAL_ACTION_COUNTS_SQL,
    "annual_revenue": sql.ROOM_REVENUE_BY_YEAR_SQL,
    "revenue_drill_across": sql.REVENUE_DRILL_ACROSS_SQL,
    "annual_growth_report": sql.ANNUAL_GROWTH_SQL,
    "quarterly_metrics": sql.QUARTERLY_METRICS_SQL,
    "quarterly_report": sql.QUARTERLY_REPORT_SQL,
    "latest_year": sql.LATEST_FACILITY_YEAR_SQL,
    "facility_pivot": sql.FACILITY_PIVOT_SQL,
    "ancillary_per_night": sql.ANCILLARY_PER_NIGHT_SQL,
    "peer_rank_report": sql.PEER_RANK_SQL,
    "hotel_annual_revenue": sql.HOTEL_ANNUAL_REVENUE_SQL,
    "guest_segments": sql.GUEST_SEGMENTS_SQL,
    "staff_cost_report": sql.STAFF_COST_SQL,
    "facility_type_revenue": sql.FACILITY_TYPE_REVENUE_SQL,
    "audit_null_keys": sql.NULL_FACT_KEYS_SQL,
    "reconcile_counts": sql.ROW_COUNT_RECONCILIATION_SQL,
    "reconcile_room_revenue": sql.ROOM_REVENUE_RECONCILIATION_SQL,
    "reconcile_facility_revenue": sql.FACILITY_REVENUE_RECONCILIATION_SQL,
    "spot_sample": sql.GUEST_SPOT_SAMPLE_SQL,
    "growth_direction": sql.GROWTH_DIRECTION_SQL,
    "complete_quarters": sql.COMPLETE_QUARTERS_SQL,
    "fact_key_collisions": sql.FACT_KEY_COLLISIONS_SQL,
    "email_collisions": sql.EMAIL_COLLISIONS_SQL,
    "late_arrivals": sql.LATE_ARRIVALS_SQL,
    "growth_matrix": sql.GROWTH_MATRIX_SQL,
    "spend_mix": sql.SPEND_MIX_SQL,
    "ytd_growth": sql.YTD_GROWTH_SQL,
    "source_changes": sql.SOURCE_CHANGES_SQL,
    "history_replay": sql.HISTORY_REPLAY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    problem = diff(getattr(jobs, name)(spark, root), root, CASES[name])
    assert problem is None, problem
