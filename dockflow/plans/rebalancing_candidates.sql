-- Stations short of bikes or docks for most of an hour, and neighbours with some to spare.
WITH r AS (
  SELECT DISTINCT id, station_id, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour,
         available_bikes, available_docks
  FROM kiosk_readings),
u AS (
  SELECT hour, station_id, 'bikes' AS need, available_bikes AS n FROM r
  UNION ALL SELECT hour, station_id, 'docks', available_docks FROM r),
s AS (
  SELECT hour, station_id, need, avg(CASE WHEN n <= 0 THEN 1.0 ELSE 0.0 END) > 0.5 AS short, min(n) AS spare
  FROM u WHERE n IS NOT NULL GROUP BY ALL),
p AS (
  SELECT * FROM (SELECT station_id, hood_1 AS hood, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
                 FROM station_places) WHERE rn = 1 AND hood IS NOT NULL),
t AS (SELECT s.*, p.hood FROM s JOIN p USING (station_id))
SELECT a.hour, a.station_id, a.need, a.hood, count(*) AS helper_count, CAST(sum(b.spare) AS BIGINT) AS spare_total,
       first(b.station_id ORDER BY b.spare DESC, b.station_id) AS best_helper_id
FROM t a JOIN t b ON a.hour = b.hour AND a.need = b.need AND a.hood = b.hood AND a.station_id <> b.station_id
WHERE a.short AND b.spare > 0
GROUP BY a.hour, a.station_id, a.need, a.hood
