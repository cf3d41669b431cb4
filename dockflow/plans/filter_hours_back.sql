-- Readings strictly inside the last full UTC hour before the latest reading.
WITH b AS (SELECT floor(epoch(max(created_at)) / 3600) * 3600 AS h FROM dock_readings)
SELECT DISTINCT d.id, d.station_id, d.created_at
FROM dock_readings d, b
WHERE epoch(d.created_at) > b.h - 3600 AND epoch(d.created_at) < b.h
