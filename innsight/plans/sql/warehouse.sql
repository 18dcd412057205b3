-- The warehouse as the initial load (first extract) and one incremental run
-- (latest extract) build it, written as plain SQL over the delivered tables.
WITH
extract_times AS (SELECT extracted_at FROM hotels UNION SELECT extracted_at FROM guests UNION SELECT extracted_at FROM rooms UNION SELECT extracted_at FROM hotel_services UNION SELECT extracted_at FROM bookings UNION SELECT extracted_at FROM booking_details UNION SELECT extracted_at FROM guest_services),
t AS (SELECT min(extracted_at) AS t1, max(extracted_at) AS t2 FROM extract_times),
s1_hotels AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY hotel_id ORDER BY x.extracted_at DESC) AS rn FROM hotels x, t WHERE x.extracted_at <= t.t1) WHERE rn = 1),
s1_guests AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY guest_id ORDER BY x.extracted_at DESC) AS rn FROM guests x, t WHERE x.extracted_at <= t.t1) WHERE rn = 1),
s1_rooms AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY room_id ORDER BY x.extracted_at DESC) AS rn FROM rooms x, t WHERE x.extracted_at <= t.t1) WHERE rn = 1),
s1_hotel_services AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY service_id ORDER BY x.extracted_at DESC) AS rn FROM hotel_services x, t WHERE x.extracted_at <= t.t1) WHERE rn = 1),
s1_bookings AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY booking_id ORDER BY x.extracted_at DESC) AS rn FROM bookings x, t WHERE x.extracted_at <= t.t1) WHERE rn = 1),
s1_booking_details AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY booking_id, room_id ORDER BY x.extracted_at DESC) AS rn FROM booking_details x, t WHERE x.extracted_at <= t.t1) WHERE rn = 1),
s1_guest_services AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY guest_id, service_id, usage_date ORDER BY x.extracted_at DESC) AS rn FROM guest_services x, t WHERE x.extracted_at <= t.t1) WHERE rn = 1),
s2_hotels AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY hotel_id ORDER BY x.extracted_at DESC) AS rn FROM hotels x, t WHERE x.extracted_at <= t.t2) WHERE rn = 1),
s2_guests AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY guest_id ORDER BY x.extracted_at DESC) AS rn FROM guests x, t WHERE x.extracted_at <= t.t2) WHERE rn = 1),
s2_rooms AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY room_id ORDER BY x.extracted_at DESC) AS rn FROM rooms x, t WHERE x.extracted_at <= t.t2) WHERE rn = 1),
s2_hotel_services AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY service_id ORDER BY x.extracted_at DESC) AS rn FROM hotel_services x, t WHERE x.extracted_at <= t.t2) WHERE rn = 1),
s2_bookings AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY booking_id ORDER BY x.extracted_at DESC) AS rn FROM bookings x, t WHERE x.extracted_at <= t.t2) WHERE rn = 1),
s2_booking_details AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY booking_id, room_id ORDER BY x.extracted_at DESC) AS rn FROM booking_details x, t WHERE x.extracted_at <= t.t2) WHERE rn = 1),
s2_guest_services AS (SELECT * EXCLUDE (rn) FROM (SELECT x.*, row_number() OVER (PARTITION BY guest_id, service_id, usage_date ORDER BY x.extracted_at DESC) AS rn FROM guest_services x, t WHERE x.extracted_at <= t.t2) WHERE rn = 1),
cal AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter
  FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)),
dg0 AS (SELECT CAST(row_number() OVER (ORDER BY guest_id) AS BIGINT) AS guest_key, guest_id,
               coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS guest_full_name, state, country, region
        FROM s1_guests),
dh0 AS (SELECT CAST(row_number() OVER (ORDER BY hotel_id) AS BIGINT) AS hotel_key, hotel_id, city, region, state, country,
               postal_code, rating, email, phone FROM s1_hotels),
dr0 AS (SELECT CAST(row_number() OVER (ORDER BY room_id) AS BIGINT) AS room_key, room_id, room_type, bed_count,
               TIMESTAMP '2000-01-01 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS expiry_date,
               'Y' AS current_flag FROM s1_rooms),
df0 AS (SELECT CAST(row_number() OVER (ORDER BY service_id) AS BIGINT) AS facility_key, service_id AS facility_id,
               service_name AS facility_name, service_type AS facility_type FROM s1_hotel_services),
fr0 AS (
  SELECT dg.guest_key, dh.hotel_key, dr.room_key, c.date_key, bd.booking_id, bd.room_id AS booking_detail_id,
         bd.duration_days, r.price AS room_price_per_night,
         CAST(bd.duration_days * r.price AS DECIMAL(12,2)) AS calculated_booking_amount
  FROM s1_booking_details bd
  JOIN s1_bookings b ON bd.booking_id = b.booking_id
  JOIN s1_rooms r ON bd.room_id = r.room_id
  JOIN dg0 dg ON b.guest_id = dg.guest_id
  JOIN dh0 dh ON r.hotel_id = dh.hotel_id
  JOIN dr0 dr ON r.room_id = dr.room_id AND dr.current_flag = 'Y'
  JOIN cal c ON CAST(bd.checkin_date AS DATE) = c.full_date),
ff0_all AS (
  SELECT dg.guest_key, df.facility_key, dh.hotel_key, c.date_key, gs.service_id AS facility_booking_id,
         gs.quantity AS facility_quantity, s.service_price AS facility_unit_price,
         CAST(gs.total_amount AS DECIMAL(12,2)) AS facility_total_amount, gs.usage_date
  FROM s1_guest_services gs
  JOIN s1_hotel_services s ON gs.service_id = s.service_id
  JOIN dg0 dg ON gs.guest_id = dg.guest_id
  JOIN df0 df ON s.service_id = df.facility_id
  JOIN dh0 dh ON s.hotel_id = dh.hotel_id
  JOIN cal c ON CAST(gs.usage_date AS DATE) = c.full_date),
ff0 AS (SELECT * EXCLUDE (usage_date, rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY guest_key, facility_key, date_key ORDER BY usage_date) AS rn FROM ff0_all)
        WHERE rn = 1),
cg AS (SELECT guest_id, first_name, last_name, upper(state) AS state, upper(country) AS country,
              coalesce(region, 'N/A') AS region FROM s2_guests),
dg1_m AS (
  SELECT d.*, s.guest_id IS NOT NULL AND (
           d.guest_full_name IS DISTINCT FROM (coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, ''))
           OR coalesce(d.state, ' ') <> coalesce(s.state, ' ') OR coalesce(d.country, ' ') <> coalesce(s.country, ' ')
           OR coalesce(d.region, ' ') <> coalesce(s.region, ' ')) AS chg,
         coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, '') AS s_name, s.state AS s_state,
         s.country AS s_country, s.region AS s_region
  FROM dg0 d LEFT JOIN cg s ON d.guest_id = s.guest_id),
dg1 AS (
  SELECT guest_key, guest_id, CASE WHEN chg THEN s_name ELSE guest_full_name END AS guest_full_name,
         CASE WHEN chg THEN s_state ELSE state END AS state, CASE WHEN chg THEN s_country ELSE country END AS country,
         CASE WHEN chg THEN s_region ELSE region END AS region
  FROM dg1_m
  UNION ALL
  SELECT (SELECT coalesce(max(guest_key), 0) FROM dg0) + row_number() OVER (ORDER BY s.guest_id), s.guest_id,
         coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, ''), s.state, s.country, s.region
  FROM cg s WHERE NOT EXISTS (SELECT 1 FROM dg0 d WHERE d.guest_id = s.guest_id)),
dh1_m AS (
  SELECT d.*, s.rating AS s_rating, s.email AS s_email, s.phone AS s_phone,
         s.hotel_id IS NOT NULL AND (coalesce(d.rating, -1) <> coalesce(s.rating, -1)
           OR (d.email IS NOT NULL AND s.email IS NOT NULL AND d.email <> s.email)
           OR (d.phone IS NOT NULL AND s.phone IS NOT NULL AND d.phone <> s.phone)) AS chg
  FROM dh0 d LEFT JOIN s2_hotels s ON d.hotel_id = s.hotel_id),
dh1 AS (
  SELECT hotel_key, hotel_id, city, region, state, country, postal_code,
         CASE WHEN chg THEN s_rating ELSE rating END AS rating, CASE WHEN chg THEN s_email ELSE email END AS email,
         CASE WHEN chg THEN s_phone ELSE phone END AS phone
  FROM dh1_m
  UNION ALL
  SELECT (SELECT coalesce(max(hotel_key), 0) FROM dh0) + row_number() OVER (ORDER BY s.hotel_id), s.hotel_id, s.city,
         s.region, s.state, s.country, s.postal_code, s.rating, s.email, s.phone
  FROM s2_hotels s WHERE NOT EXISTS (SELECT 1 FROM dh0 d WHERE d.hotel_id = s.hotel_id)),
df1_m AS (
  SELECT d.*, s.service_name AS s_name, s.service_type AS s_type,
         s.service_id IS NOT NULL AND (d.facility_name IS DISTINCT FROM s.service_name
           OR d.facility_type IS DISTINCT FROM s.service_type) AS chg
  FROM df0 d LEFT JOIN s2_hotel_services s ON d.facility_id = s.service_id),
df1 AS (
  SELECT facility_key, facility_id, CASE WHEN chg THEN s_name ELSE facility_name END AS facility_name,
         CASE WHEN chg THEN s_type ELSE facility_type END AS facility_type
  FROM df1_m
  UNION ALL
  SELECT (SELECT coalesce(max(facility_key), 0) FROM df0) + row_number() OVER (ORDER BY s.service_id), s.service_id,
         s.service_name, s.service_type
  FROM s2_hotel_services s WHERE NOT EXISTS (SELECT 1 FROM df0 d WHERE d.facility_id = s.service_id)),
dr_m AS (
  SELECT d.*, (d.current_flag = 'Y' AND s.room_id IS NOT NULL AND (d.room_type IS DISTINCT FROM s.room_type
           OR d.bed_count IS DISTINCT FROM s.bed_count)) AS exp
  FROM dr0 d LEFT JOIN s2_rooms s ON d.room_id = s.room_id),
dr_exp AS (
  SELECT room_key, room_id, room_type, bed_count, effective_date,
         CASE WHEN exp THEN t.t2 - INTERVAL 1 DAY ELSE expiry_date END AS expiry_date,
         CASE WHEN exp THEN 'N' ELSE current_flag END AS current_flag, exp
  FROM dr_m, t),
dr1 AS (
  SELECT room_key, room_id, room_type, bed_count, effective_date, expiry_date, current_flag FROM dr_exp
  UNION ALL
  SELECT (SELECT coalesce(max(room_key), 0) FROM dr_exp) + row_number() OVER (ORDER BY s.room_id), s.room_id,
         s.room_type, s.bed_count, t.t2, TIMESTAMP '9999-12-31 00:00:00', 'Y'
  FROM s2_rooms s, t WHERE NOT EXISTS (SELECT 1 FROM dr_exp d WHERE d.room_id = s.room_id AND d.current_flag = 'Y')),
fr_cand AS (
  SELECT dg.guest_key, dh.hotel_key, dr.room_key, c.date_key, bd.booking_id, bd.room_id AS booking_detail_id,
         bd.duration_days, r.price AS room_price_per_night,
         CAST(bd.duration_days * r.price AS DECIMAL(12,2)) AS calculated_booking_amount
  FROM s2_booking_details bd
  JOIN s2_bookings b ON bd.booking_id = b.booking_id
  JOIN s2_rooms r ON bd.room_id = r.room_id
  JOIN dg1 dg ON b.guest_id = dg.guest_id
  JOIN dh1 dh ON r.hotel_id = dh.hotel_id
  JOIN dr1 dr ON r.room_id = dr.room_id AND dr.current_flag = 'Y'
  JOIN cal c ON CAST(bd.checkin_date AS DATE) = c.full_date),
fr_delta AS (SELECT * FROM fr_cand c WHERE NOT EXISTS (
  SELECT 1 FROM fr0 f WHERE f.booking_id = c.booking_id AND f.booking_detail_id = c.booking_detail_id)),
fr1 AS (SELECT * FROM fr0 UNION ALL SELECT * FROM fr_delta),
ff_cand_all AS (
  SELECT dg.guest_key, df.facility_key, dh.hotel_key, c.date_key, gs.service_id AS facility_booking_id,
         gs.quantity AS facility_quantity, s.service_price AS facility_unit_price,
         CAST(gs.total_amount AS DECIMAL(12,2)) AS facility_total_amount, gs.usage_date
  FROM s2_guest_services gs
  JOIN s2_hotel_services s ON gs.service_id = s.service_id
  JOIN dg1 dg ON gs.guest_id = dg.guest_id
  JOIN df1 df ON s.service_id = df.facility_id
  JOIN dh1 dh ON s.hotel_id = dh.hotel_id
  JOIN cal c ON CAST(gs.usage_date AS DATE) = c.full_date),
ff_cand AS (SELECT * EXCLUDE (usage_date, rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY guest_key, facility_key, date_key ORDER BY usage_date) AS rn
          FROM ff_cand_all) WHERE rn = 1),
ff_delta AS (SELECT * FROM ff_cand c WHERE NOT EXISTS (
  SELECT 1 FROM ff0 f WHERE f.facility_booking_id = c.facility_booking_id AND f.guest_key = c.guest_key
                        AND f.date_key = c.date_key)),
ff1 AS (SELECT * FROM ff0 UNION ALL SELECT * FROM ff_delta),
room_year AS (SELECT c.year, CAST(sum(f.calculated_booking_amount) AS DECIMAL(22,2)) AS revenue
              FROM fr1 f JOIN cal c ON f.date_key = c.date_key GROUP BY c.year),
fac_year AS (SELECT c.year, CAST(sum(f.facility_total_amount) AS DECIMAL(22,2)) AS revenue
             FROM ff1 f JOIN cal c ON f.date_key = c.date_key GROUP BY c.year),
drill AS (
  SELECT coalesce(r.year, f.year) AS year, coalesce(r.revenue, 0)::DECIMAL(22,2) AS room_revenue,
         coalesce(f.revenue, 0)::DECIMAL(22,2) AS facility_revenue,
         CAST(coalesce(r.revenue, 0) + coalesce(f.revenue, 0) AS DECIMAL(23,2)) AS grand_total
  FROM room_year r FULL OUTER JOIN fac_year f ON r.year = f.year),
prepaid AS (
  SELECT c.year, c.quarter, f.calculated_booking_amount,
         (epoch(CAST(c.full_date AS TIMESTAMP)) - epoch(b.payment_date)) / 86400.0 AS lead_days
  FROM fr1 f JOIN cal c ON f.date_key = c.date_key JOIN s2_bookings b ON f.booking_id = b.booking_id
  WHERE b.payment_date < CAST(c.full_date AS TIMESTAMP)),
qm AS (
  SELECT year, quarter, CAST(sum(calculated_booking_amount) AS DECIMAL(22,2)) AS room_revenue,
         CAST(count(*) AS BIGINT) AS bookings, avg(lead_days) AS avg_lead_days
  FROM prepaid GROUP BY year, quarter),
qc AS (
  SELECT *, lag(room_revenue, 1, 0) OVER (PARTITION BY quarter ORDER BY year) AS prev_revenue,
         lag(bookings, 1, 0) OVER (PARTITION BY quarter ORDER BY year) AS prev_bookings,
         lag(avg_lead_days, 1, 0) OVER (PARTITION BY quarter ORDER BY year) AS prev_lead,
         rank() OVER (PARTITION BY year ORDER BY room_revenue DESC) AS revenue_rank
  FROM qm),
qr AS (
  SELECT year, 'Q' || quarter AS quarter, '#' || revenue_rank AS quarter_rank, room_revenue,
         CASE WHEN prev_revenue = 0 THEN 'N/A'
              ELSE CAST(CAST(round((room_revenue - prev_revenue) * 100.0 / prev_revenue, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS rev_growth,
         bookings,
         CASE WHEN prev_bookings = 0 THEN 'N/A'
              ELSE CAST(CAST(round((bookings - prev_bookings) * 100.0 / prev_bookings, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS vol_growth,
         avg_lead_days,
         printf('%+,.1f', round(avg_lead_days - prev_lead, 1)) || ' Days' AS lead_change
  FROM qc),
latest AS (SELECT max(c.year) AS latest_year FROM ff1 f JOIN cal c ON f.date_key = c.date_key),
pivot_y AS (
  SELECT f.hotel_key,
         CAST(sum(CASE WHEN d.facility_type = 'Dining' THEN f.facility_total_amount END) AS DECIMAL(22,2)) AS dining,
         CAST(sum(CASE WHEN d.facility_type = 'Business' THEN f.facility_total_amount END) AS DECIMAL(22,2)) AS business,
         CAST(sum(CASE WHEN d.facility_type = 'Recreation' THEN f.facility_total_amount END) AS DECIMAL(22,2)) AS recreation,
         CAST(sum(CASE WHEN d.facility_type = 'Wellness' THEN f.facility_total_amount END) AS DECIMAL(22,2)) AS wellness
  FROM ff1 f JOIN cal c ON f.date_key = c.date_key JOIN df1 d ON f.facility_key = d.facility_key, latest
  WHERE c.year = latest.latest_year GROUP BY f.hotel_key),
nights_y AS (
  SELECT f.hotel_key, CAST(sum(f.duration_days) AS BIGINT) AS room_nights
  FROM fr1 f JOIN cal c ON f.date_key = c.date_key, latest WHERE c.year = latest.latest_year GROUP BY f.hotel_key),
anc AS (
  SELECT n.hotel_key, n.room_nights,
         coalesce(p.dining, 0)::DECIMAL(22,2) AS dining, coalesce(p.business, 0)::DECIMAL(22,2) AS business,
         coalesce(p.recreation, 0)::DECIMAL(22,2) AS recreation, coalesce(p.wellness, 0)::DECIMAL(22,2) AS wellness,
         CAST(coalesce(p.dining, 0) + coalesce(p.business, 0) + coalesce(p.recreation, 0) + coalesce(p.wellness, 0) AS DECIMAL(22,2)) AS ancillary_revenue
  FROM nights_y n LEFT JOIN pivot_y p ON n.hotel_key = p.hotel_key WHERE n.room_nights > 0),
peer AS (
  SELECT h.hotel_id, h.rating,
         coalesce(CAST(h.rating AS VARCHAR), '') || ' Star: ' ||
           rank() OVER (PARTITION BY h.rating ORDER BY a.ancillary_revenue / a.room_nights DESC) || ' of ' ||
           count(*) OVER (PARTITION BY h.rating) AS peer_label,
         h.city, h.country, CAST(a.ancillary_revenue AS DOUBLE) / a.room_nights AS ancillary_per_night,
         a.dining, a.business, a.recreation, a.wellness
  FROM anc a JOIN dh1 h ON a.hotel_key = h.hotel_key)
