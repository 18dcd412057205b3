"""Plain-SQL statements of what the jobs return, for DuckDB over the
delivered tables (each registered as a view under its own name).

They restate each job's definition row by row, with global windows and
nested subqueries a distributed plan avoids, and are used by the tests to
check the Spark jobs. ``warehouse.sql`` builds the default warehouse (initial
load at the first extract, one incremental run at the latest) as a chain of
named subqueries; the statements below select from it.
"""

from __future__ import annotations

from pathlib import Path

WAREHOUSE_CTE = (Path(__file__).parent / "sql" / "warehouse.sql").read_text()


def _snapshot(table: str, key: str, when: str) -> str:
    return (
        "WITH extract_times AS (SELECT extracted_at FROM hotels UNION SELECT extracted_at FROM guests UNION "
        "SELECT extracted_at FROM rooms UNION SELECT extracted_at FROM hotel_services UNION SELECT extracted_at "
        "FROM bookings UNION SELECT extracted_at FROM booking_details UNION SELECT extracted_at FROM guest_services),"
        " t AS (SELECT min(extracted_at) AS t1, max(extracted_at) AS t2 FROM extract_times) "
        f"SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY {key} ORDER BY x.extracted_at DESC) "
        f"AS rn FROM {table} x, t WHERE x.extracted_at <= t.{when}) WHERE rn = 1"
    )


HOTEL_SNAPSHOT_SQL = _snapshot("hotels", "hotel_id", "t1")
GUEST_SNAPSHOT_SQL = _snapshot("guests", "guest_id", "t1")
ROOM_SNAPSHOT_SQL = _snapshot("rooms", "room_id", "t1")
SERVICE_SNAPSHOT_SQL = _snapshot("hotel_services", "service_id", "t1")
BOOKING_SNAPSHOT_SQL = _snapshot("bookings", "booking_id", "t1")
BOOKING_DETAIL_SNAPSHOT_SQL = _snapshot("booking_details", "booking_id, room_id", "t1")
GUEST_SERVICE_SNAPSHOT_SQL = _snapshot("guest_services", "guest_id, service_id, usage_date", "t1")

CLEANSED_GUESTS_SQL = WAREHOUSE_CTE + "SELECT * FROM cg"
SURROGATE_GUEST_KEYS_SQL = (
    "SELECT guest_id AS natural_id, CAST(row_number() OVER (ORDER BY guest_id) AS BIGINT) AS surrogate_key "
    "FROM (SELECT DISTINCT guest_id FROM guests WHERE guest_id IS NOT NULL)"
)
INITIAL_GUEST_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * FROM dg0"
INITIAL_HOTEL_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * FROM dh0"
INITIAL_ROOM_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * FROM dr0"
INITIAL_FACILITY_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * FROM df0"
INITIAL_ROOM_FACT_SQL = WAREHOUSE_CTE + "SELECT * FROM fr0"
INITIAL_FACILITY_FACT_SQL = WAREHOUSE_CTE + "SELECT * FROM ff0"
MERGED_GUEST_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * FROM dg1"
MERGED_HOTEL_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * FROM dh1"
MERGED_FACILITY_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * FROM df1"
EXPIRED_ROOM_DIMENSION_SQL = WAREHOUSE_CTE + "SELECT * EXCLUDE (exp) FROM dr_exp"
ROOM_HISTORY_SQL = WAREHOUSE_CTE + "SELECT * FROM dr1"
ROOM_FACT_AFTER_INCREMENTAL_SQL = WAREHOUSE_CTE + "SELECT * FROM fr1"
FACILITY_FACT_AFTER_INCREMENTAL_SQL = WAREHOUSE_CTE + "SELECT * FROM ff1"
ROOM_FACT_DELTA_SQL = WAREHOUSE_CTE + "SELECT * FROM fr_delta"
FACILITY_FACT_DELTA_SQL = WAREHOUSE_CTE + "SELECT * FROM ff_delta"

TABLE_ROWS_AFTER_INCREMENTAL_SQL = WAREHOUSE_CTE + """
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM cal
UNION ALL SELECT 'dim_guest', count(*) FROM dg1
UNION ALL SELECT 'dim_hotel', count(*) FROM dh1
UNION ALL SELECT 'dim_room', count(*) FROM dr1
UNION ALL SELECT 'dim_facility', count(*) FROM df1
UNION ALL SELECT 'fact_booking_room', count(*) FROM fr1
UNION ALL SELECT 'fact_facility_booking', count(*) FROM ff1"""

TABLE_ROWS_AFTER_INITIAL_SQL = WAREHOUSE_CTE + """
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM cal
UNION ALL SELECT 'dim_guest', count(*) FROM dg0
UNION ALL SELECT 'dim_hotel', count(*) FROM dh0
UNION ALL SELECT 'dim_room', count(*) FROM dr0
UNION ALL SELECT 'dim_facility', count(*) FROM df0
UNION ALL SELECT 'fact_booking_room', count(*) FROM fr0
UNION ALL SELECT 'fact_facility_booking', count(*) FROM ff0"""

INCREMENTAL_ACTION_COUNTS_SQL = WAREHOUSE_CTE + """
SELECT 'dim_guest' AS table_name, 'inserted' AS action, CAST((SELECT count(*) FROM dg1) - (SELECT count(*) FROM dg0) AS BIGINT) AS rows
UNION ALL SELECT 'dim_guest', 'updated', (SELECT count(*) FROM dg1_m WHERE chg)
UNION ALL SELECT 'dim_hotel', 'inserted', (SELECT count(*) FROM dh1) - (SELECT count(*) FROM dh0)
UNION ALL SELECT 'dim_hotel', 'updated', (SELECT count(*) FROM dh1_m WHERE chg)
UNION ALL SELECT 'dim_facility', 'inserted', (SELECT count(*) FROM df1) - (SELECT count(*) FROM df0)
UNION ALL SELECT 'dim_facility', 'updated', (SELECT count(*) FROM df1_m WHERE chg)
UNION ALL SELECT 'dim_room', 'expired', (SELECT count(*) FROM dr_exp WHERE exp)
UNION ALL SELECT 'dim_room', 'inserted', (SELECT count(*) FROM dr1) - (SELECT count(*) FROM dr0)
UNION ALL SELECT 'fact_booking_room', 'inserted', (SELECT count(*) FROM fr_delta)
UNION ALL SELECT 'fact_facility_booking', 'inserted', (SELECT count(*) FROM ff_delta)"""

ROOM_REVENUE_BY_YEAR_SQL = WAREHOUSE_CTE + "SELECT year, revenue FROM room_year"
REVENUE_DRILL_ACROSS_SQL = WAREHOUSE_CTE + "SELECT * FROM drill"
ANNUAL_GROWTH_SQL = WAREHOUSE_CTE + """
SELECT year, room_revenue, facility_revenue, grand_total,
       CAST(lag(grand_total, 1, 0) OVER (ORDER BY year) AS DECIMAL(23,2)) AS previous_total,
       CASE WHEN lag(grand_total, 1, 0) OVER (ORDER BY year) = 0 THEN 'N/A'
            ELSE CAST(CAST(round((grand_total - lag(grand_total) OVER (ORDER BY year)) * 100.0
                                 / lag(grand_total) OVER (ORDER BY year), 2) AS DECIMAL(38,2)) AS VARCHAR) || '%'
       END AS growth_label
FROM drill ORDER BY year"""
QUARTERLY_METRICS_SQL = WAREHOUSE_CTE + "SELECT * FROM qm"
QUARTERLY_REPORT_SQL = WAREHOUSE_CTE + "SELECT * FROM qr ORDER BY year, quarter"
LATEST_FACILITY_YEAR_SQL = WAREHOUSE_CTE + "SELECT CAST(latest_year AS INTEGER) AS latest_year FROM latest"
FACILITY_PIVOT_SQL = WAREHOUSE_CTE + "SELECT * FROM pivot_y"
ANCILLARY_PER_NIGHT_SQL = WAREHOUSE_CTE + """
SELECT hotel_key, room_nights, ancillary_revenue, CAST(ancillary_revenue AS DOUBLE) / room_nights AS ancillary_per_night
FROM anc"""
PEER_RANK_SQL = WAREHOUSE_CTE + "SELECT * FROM peer ORDER BY rating DESC NULLS FIRST, ancillary_per_night DESC"
HOTEL_ANNUAL_REVENUE_SQL = WAREHOUSE_CTE + """,
r AS (SELECT hotel_key, c.year, CAST(sum(duration_days) AS BIGINT) AS room_nights,
             CAST(sum(calculated_booking_amount) AS DECIMAL(22,2)) AS room_revenue
      FROM fr1 JOIN cal c USING (date_key) GROUP BY ALL),
f AS (SELECT hotel_key, c.year, CAST(sum(facility_total_amount) AS DECIMAL(22,2)) AS facility_revenue
      FROM ff1 JOIN cal c USING (date_key) GROUP BY ALL)
SELECT h.hotel_id, CAST(coalesce(r.year, f.year) AS INTEGER) AS year, coalesce(r.room_nights, 0) AS room_nights,
       coalesce(r.room_revenue, 0)::DECIMAL(22,2) AS room_revenue,
       coalesce(f.facility_revenue, 0)::DECIMAL(22,2) AS facility_revenue,
       CAST(coalesce(r.room_revenue, 0) + coalesce(f.facility_revenue, 0) AS DECIMAL(23,2)) AS total_revenue
FROM r FULL OUTER JOIN f ON r.hotel_key = f.hotel_key AND r.year = f.year
JOIN dh1 h ON h.hotel_key = coalesce(r.hotel_key, f.hotel_key)"""
STAFF_COST_SQL = f"""
WITH revenue AS ({HOTEL_ANNUAL_REVENUE_SQL}), last_year AS ({LATEST_FACILITY_YEAR_SQL})
SELECT hotel_id, employees, payroll_min, payroll_max, total_revenue, CAST(total_revenue AS DOUBLE) / employees AS revenue_per_employee,
       100 * CAST(payroll_min AS DOUBLE) / nullif(total_revenue, 0) AS payroll_min_pct,
       100 * CAST(payroll_max AS DOUBLE) / nullif(total_revenue, 0) AS payroll_max_pct
FROM (SELECT d.hotel_id, count(*) AS employees, coalesce(sum(j.min_salary), 0)::DECIMAL(20,2) AS payroll_min,
             coalesce(sum(j.max_salary), 0)::DECIMAL(20,2) AS payroll_max,
             coalesce((SELECT r.total_revenue FROM revenue r, last_year l WHERE r.hotel_id = d.hotel_id AND r.year = l.latest_year - 1), 0)
               ::DECIMAL(23,2) AS total_revenue
      FROM employees e JOIN departments d ON e.department_id = d.department_id LEFT JOIN job_titles j ON e.job_id = j.job_id
      GROUP BY d.hotel_id)"""
GUEST_SEGMENTS_SQL = WAREHOUSE_CTE + """,
rows AS (SELECT guest_key, date_key, calculated_booking_amount AS amount FROM fr1
         UNION ALL SELECT guest_key, date_key, facility_total_amount FROM ff1),
per_guest AS (SELECT g.guest_id, max(c.full_date) AS last_active, count(DISTINCT r.date_key) AS active_days,
                     CAST(sum(r.amount) AS DECIMAL(23,2)) AS spend
              FROM rows r JOIN cal c ON r.date_key = c.date_key JOIN dg1 g ON r.guest_key = g.guest_key GROUP BY g.guest_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_active) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM per_guest"""
FACILITY_TYPE_REVENUE_SQL = WAREHOUSE_CTE + """
SELECT c.year, d.facility_type, CAST(sum(f.facility_total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS uses, CAST(sum(f.facility_quantity) AS BIGINT) AS quantity
FROM ff1 f JOIN cal c ON f.date_key = c.date_key JOIN df1 d ON f.facility_key = d.facility_key GROUP BY ALL"""
NULL_FACT_KEYS_SQL = WAREHOUSE_CTE + """
SELECT 'fact_booking_room' AS table_name, CAST(count(*) FILTER (WHERE guest_key IS NULL OR hotel_key IS NULL
       OR room_key IS NULL OR date_key IS NULL) AS BIGINT) AS null_key_rows FROM fr1
UNION ALL SELECT 'fact_facility_booking', count(*) FILTER (WHERE guest_key IS NULL OR facility_key IS NULL
       OR hotel_key IS NULL OR date_key IS NULL) FROM ff1"""
NULL_FACT_KEYS_SQL = ("SELECT table_name, null_key_rows, CASE WHEN null_key_rows = 0 THEN 'OK' ELSE 'FAIL' END AS status "
                      "FROM (" + NULL_FACT_KEYS_SQL + ")")
ROW_COUNT_RECONCILIATION_SQL = WAREHOUSE_CTE + """,
p AS (
  SELECT 'dim_guest' AS check_name, (SELECT count(*) FROM s2_guests) AS s, (SELECT count(*) FROM dg1) AS w
  UNION ALL SELECT 'dim_hotel', (SELECT count(*) FROM s2_hotels), (SELECT count(*) FROM dh1)
  UNION ALL SELECT 'dim_facility', (SELECT count(*) FROM s2_hotel_services), (SELECT count(*) FROM df1)
  UNION ALL SELECT 'dim_room', (SELECT count(*) FROM s2_rooms), (SELECT count(*) FROM dr1 WHERE current_flag = 'Y')
  UNION ALL SELECT 'fact_booking_room', (SELECT count(*) FROM s2_booking_details), (SELECT count(*) FROM fr1)
  UNION ALL SELECT 'fact_facility_booking', (SELECT count(*) FROM s2_guest_services), (SELECT count(*) FROM ff1))
SELECT check_name, CAST(s AS BIGINT) AS source_rows, CAST(w AS BIGINT) AS warehouse_rows,
       CASE WHEN s = w THEN 'OK' ELSE 'FAIL' END AS status FROM p"""
ROOM_REVENUE_RECONCILIATION_SQL = WAREHOUSE_CTE + """,
v AS (SELECT CAST(coalesce((SELECT sum(bd.duration_days * r.price) FROM s2_booking_details bd
                            JOIN s2_rooms r ON bd.room_id = r.room_id), 0) AS DECIMAL(38,2)) AS source_total,
             CAST(coalesce((SELECT sum(calculated_booking_amount) FROM fr1), 0) AS DECIMAL(38,2)) AS warehouse_total)
SELECT source_total, warehouse_total, CAST(source_total - warehouse_total AS DECIMAL(38,2)) AS difference,
       CASE WHEN source_total = warehouse_total THEN 'OK' ELSE 'FAIL' END AS status FROM v"""
FACILITY_REVENUE_RECONCILIATION_SQL = WAREHOUSE_CTE + """,
v AS (SELECT CAST(coalesce((SELECT sum(total_amount) FROM s2_guest_services), 0) AS DECIMAL(38,2)) AS source_total,
             CAST(coalesce((SELECT sum(facility_total_amount) FROM ff1), 0) AS DECIMAL(38,2)) AS warehouse_total)
SELECT source_total, warehouse_total, CAST(source_total - warehouse_total AS DECIMAL(38,2)) AS difference,
       CASE WHEN source_total = warehouse_total THEN 'OK' ELSE 'FAIL' END AS status FROM v"""
GUEST_SPOT_SAMPLE_SQL = WAREHOUSE_CTE + "SELECT * FROM dg1 ORDER BY guest_key LIMIT 5"
GROWTH_DIRECTION_SQL = WAREHOUSE_CTE + """,
g AS (SELECT year, CAST(grand_total AS DOUBLE) / 1000000.0 AS grand_total_millions,
             CASE WHEN lag(grand_total) OVER (ORDER BY year) <> 0
                  THEN 100.0 * (CAST(grand_total AS DOUBLE) / CAST(lag(grand_total) OVER (ORDER BY year) AS DOUBLE) - 1)
             END AS pct_change FROM drill)
SELECT *, CASE WHEN pct_change >= 0 THEN 'growth' WHEN pct_change < 0 THEN 'decline' END AS direction
FROM g ORDER BY year"""
COMPLETE_QUARTERS_SQL = WAREHOUSE_CTE + """,
cut AS (SELECT max(full_date) AS cutoff FROM (SELECT date_key FROM fr1 UNION ALL SELECT date_key FROM ff1)
        JOIN cal USING (date_key))
SELECT qr.* FROM qr, cut
WHERE last_day(make_date(qr.year, CAST(substr(qr.quarter, 2, 1) AS INTEGER) * 3, 1)) <= cut.cutoff"""
FACT_KEY_COLLISIONS_SQL = WAREHOUSE_CTE + """
SELECT guest_id, service_id, CAST(usage_date AS DATE) AS usage_day, CAST(count(*) AS BIGINT) AS uses,
       min(usage_date) AS first_use, max(usage_date) AS last_use
FROM s2_guest_services GROUP BY ALL HAVING count(*) >= 2"""
EMAIL_COLLISIONS_SQL = WAREHOUSE_CTE + """
SELECT email_normalised, CAST(count(*) AS BIGINT) AS guests, list_sort(list(guest_id)) AS guest_ids
FROM (SELECT DISTINCT lower(trim(email)) AS email_normalised, guest_id FROM s2_guests WHERE email IS NOT NULL)
GROUP BY email_normalised HAVING count(*) >= 2"""
LATE_ARRIVALS_SQL = WAREHOUSE_CTE + """,
late AS (
  SELECT 'bookings' AS source_table, year(payment_date) AS business_year, x.* FROM
    (SELECT DISTINCT * FROM bookings) x, t
    WHERE x.extracted_at > t.t1 AND x.payment_date < CAST(CAST(t.t1 AS DATE) AS TIMESTAMP)
      AND NOT EXISTS (SELECT 1 FROM bookings y WHERE y.booking_id = x.booking_id AND y.extracted_at <= t.t1))
SELECT source_table, CAST(business_year AS INTEGER) AS business_year, CAST(count(*) AS BIGINT) AS late_rows
FROM late GROUP BY ALL
UNION ALL
SELECT 'booking_details', CAST(year(checkin_date) AS INTEGER), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM booking_details) x, t
WHERE x.extracted_at > t.t1 AND x.checkin_date < CAST(CAST(t.t1 AS DATE) AS TIMESTAMP)
  AND NOT EXISTS (SELECT 1 FROM booking_details y WHERE y.booking_id = x.booking_id AND y.room_id = x.room_id
                  AND y.extracted_at <= t.t1)
GROUP BY ALL
UNION ALL
SELECT 'guest_services', CAST(year(usage_date) AS INTEGER), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM guest_services) x, t
WHERE x.extracted_at > t.t1 AND x.usage_date < CAST(CAST(t.t1 AS DATE) AS TIMESTAMP)
  AND NOT EXISTS (SELECT 1 FROM guest_services y WHERE y.guest_id = x.guest_id AND y.service_id = x.service_id
                  AND y.usage_date = x.usage_date AND y.extracted_at <= t.t1)
GROUP BY ALL"""

HISTORY_REPLAY_SQL = (
    "WITH i AS (" + TABLE_ROWS_AFTER_INITIAL_SQL + "), c AS (" + INCREMENTAL_ACTION_COUNTS_SQL + "), "
    "tt AS (SELECT min(extracted_at) AS t1, max(extracted_at) AS t2 FROM (SELECT extracted_at FROM hotels UNION "
    "SELECT extracted_at FROM guests UNION SELECT extracted_at FROM rooms UNION SELECT extracted_at FROM hotel_services "
    "UNION SELECT extracted_at FROM bookings UNION SELECT extracted_at FROM booking_details UNION "
    "SELECT extracted_at FROM guest_services)) "
    "SELECT 1 AS step, tt.t1 AS as_of, i.table_name, 'inserted' AS action, i.rows FROM i, tt "
    "UNION ALL SELECT 2, tt.t2, c.table_name, c.action, c.rows FROM c, tt"
)

GROWTH_MATRIX_SQL = WAREHOUSE_CTE + """,
cut AS (SELECT max(full_date) AS cutoff FROM (SELECT date_key FROM fr1 UNION ALL SELECT date_key FROM ff1)
        JOIN cal USING (date_key)),
cells AS (
  SELECT year, quarter,
         CASE WHEN prev_revenue = 0 THEN 'N/A'
              ELSE printf('%+.1f', round((room_revenue - prev_revenue) * 100.0 / prev_revenue, 1)) || '%' END AS cell
  FROM qc, cut WHERE last_day(make_date(year, quarter * 3, 1)) <= cut.cutoff)
SELECT year,
       coalesce(max(cell) FILTER (WHERE quarter = 1), 'N/A') AS q1,
       coalesce(max(cell) FILTER (WHERE quarter = 2), 'N/A') AS q2,
       coalesce(max(cell) FILTER (WHERE quarter = 3), 'N/A') AS q3,
       coalesce(max(cell) FILTER (WHERE quarter = 4), 'N/A') AS q4
FROM cells GROUP BY year"""

SPEND_MIX_SQL = WAREHOUSE_CTE + """,
p AS (SELECT *, row_number() OVER (ORDER BY ancillary_per_night, hotel_id) AS bar_order,
             dining + business + recreation + wellness AS total FROM peer),
u AS (
  SELECT hotel_id, 'Dining' AS category, 0 AS pos, dining AS revenue, total, city, peer_label, bar_order FROM p
  UNION ALL SELECT hotel_id, 'Business', 1, business, total, city, peer_label, bar_order FROM p
  UNION ALL SELECT hotel_id, 'Recreation', 2, recreation, total, city, peer_label, bar_order FROM p
  UNION ALL SELECT hotel_id, 'Wellness', 3, wellness, total, city, peer_label, bar_order FROM p),
s AS (SELECT *, CASE WHEN total <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct FROM u)
SELECT hotel_id, category, revenue, share_pct,
       CASE WHEN total <> 0 THEN coalesce(sum(share_pct) OVER (PARTITION BY hotel_id ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS offset_pct,
       city || ' (' || peer_label || ')' AS label, CAST(bar_order AS INTEGER) AS bar_order
FROM s"""

YTD_GROWTH_SQL = WAREHOUSE_CTE + """,
cut AS (SELECT max(full_date) AS cutoff FROM (SELECT date_key FROM fr1 UNION ALL SELECT date_key FROM ff1)
        JOIN cal USING (date_key)),
amounts AS (SELECT date_key, calculated_booking_amount AS amount FROM fr1
            UNION ALL SELECT date_key, facility_total_amount FROM ff1),
y AS (SELECT CAST(a.date_key // 10000 AS INTEGER) AS year, CAST(coalesce(sum(a.amount) FILTER (
          WHERE a.date_key % 10000 <= month(cut.cutoff) * 100 + day(cut.cutoff)), 0) AS DECIMAL(23,2)) AS ytd_revenue
      FROM amounts a, cut GROUP BY 1)
SELECT y.year, y.ytd_revenue, p.ytd_revenue AS prev_ytd_revenue,
       100 * (CAST(y.ytd_revenue AS DOUBLE) / nullif(CAST(p.ytd_revenue AS DOUBLE), 0) - 1) AS ytd_growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1 ORDER BY y.year"""


def _changes(table: str, key: str, columns: list[str]) -> str:
    cols = sorted(c for c in columns if c not in (key, "extracted_at"))
    diffs = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in cols)
    return (
        f"SELECT '{table}' AS source_table, a.{key} AS natural_id, "
        f"CASE WHEN b.{key} IS NULL THEN 'new' ELSE 'changed' END AS change_kind, "
        f"CASE WHEN b.{key} IS NULL THEN []::VARCHAR[] ELSE list_filter([{diffs}], lambda x: x IS NOT NULL) END AS changed_columns "
        f"FROM s2_{table} a LEFT JOIN s1_{table} b ON a.{key} = b.{key}"
    )


SOURCE_CHANGES_SQL = WAREHOUSE_CTE + ", ch AS (" + " UNION ALL ".join([
    _changes("hotels", "hotel_id", ["email", "phone", "rating", "city", "region", "state", "country", "postal_code"]),
    _changes("guests", "guest_id", ["first_name", "last_name", "email", "phone", "city", "region", "state", "country",
                                    "postal_code"]),
    _changes("rooms", "room_id", ["room_type", "bed_count", "price", "hotel_id"]),
    _changes("hotel_services", "service_id", ["description", "service_name", "service_price", "service_type", "hotel_id"]),
]) + ") SELECT * FROM ch WHERE change_kind = 'new' OR len(changed_columns) > 0"
