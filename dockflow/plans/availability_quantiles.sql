-- Usual bikes and docks per station, kind of day and hour, from all readings.
WITH r AS (SELECT DISTINCT id, station_id, created_at, available_bikes, available_docks FROM kiosk_readings),
w AS (SELECT *, timezone('America/New_York', created_at) AS wall FROM r),
v AS (
  SELECT id, station_id, isodow(wall) >= 6 AS is_weekend, CAST(hour(wall) AS INTEGER) AS hour_of_day,
         CASE WHEN available_bikes >= 0 THEN available_bikes END AS bikes,
         CASE WHEN available_docks >= 0 THEN available_docks END AS docks
  FROM w),
n AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, is_weekend, hour_of_day ORDER BY bikes NULLS LAST) AS b,
         row_number() OVER (PARTITION BY station_id, is_weekend, hour_of_day ORDER BY docks NULLS LAST) AS d,
         count(bikes) OVER (PARTITION BY station_id, is_weekend, hour_of_day) AS bn,
         count(docks) OVER (PARTITION BY station_id, is_weekend, hour_of_day) AS dn
  FROM v)
SELECT station_id, is_weekend, hour_of_day, count(*) AS reading_count,
       min(CASE WHEN 100 * b >= 10 * bn THEN bikes END) AS bikes_p10, min(CASE WHEN 100 * b >= 50 * bn THEN bikes END) AS bikes_p50,
       min(CASE WHEN 100 * b >= 90 * bn THEN bikes END) AS bikes_p90, min(CASE WHEN 100 * d >= 10 * dn THEN docks END) AS docks_p10,
       min(CASE WHEN 100 * d >= 50 * dn THEN docks END) AS docks_p50, min(CASE WHEN 100 * d >= 90 * dn THEN docks END) AS docks_p90
FROM n GROUP BY station_id, is_weekend, hour_of_day
