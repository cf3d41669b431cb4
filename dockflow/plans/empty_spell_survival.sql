-- Share of a station's empty spells that last longer than each length at which one ended.
WITH r AS (SELECT DISTINCT id, station_id, created_at, available_bikes AS bikes FROM kiosk_readings WHERE available_bikes IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY station_id, created_at ORDER BY id) AS rn FROM r),
e AS (
  SELECT station_id, created_at, bikes <= 0 AS is_empty,
         lag(bikes <= 0) OVER (PARTITION BY station_id ORDER BY created_at) AS was_empty,
         max(created_at) OVER (PARTITION BY station_id) AS last_at
  FROM k WHERE rn = 1),
c AS (
  SELECT station_id, created_at, is_empty, last_at, lead(created_at) OVER (PARTITION BY station_id ORDER BY created_at) AS next_at
  FROM e WHERE is_empty <> was_empty),
s AS (
  SELECT station_id, CAST(floor((epoch_us(coalesce(next_at, last_at)) - epoch_us(created_at)) / 60000000) AS BIGINT) AS minutes,
         next_at IS NOT NULL AS finished
  FROM c WHERE is_empty),
n AS (SELECT station_id, minutes, count(*) AS ended FROM s WHERE finished GROUP BY station_id, minutes),
a AS (
  SELECT n.station_id, n.minutes, n.ended, count(*) AS at_risk
  FROM n JOIN s ON s.station_id = n.station_id AND s.minutes >= n.minutes GROUP BY n.station_id, n.minutes, n.ended)
SELECT a.station_id, a.minutes, a.at_risk, a.ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM a b WHERE b.station_id = a.station_id AND b.minutes <= a.minutes) AS still_empty
FROM a
