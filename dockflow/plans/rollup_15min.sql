-- Every (station, 15-minute interval, status class) group of all readings.
WITH r AS (
  SELECT DISTINCT id, station_id, available_bikes, available_docks, station_status, created_at,
         to_timestamp(floor(epoch(created_at) / 900) * 900) AS time_interval,
         lower(rtrim(station_status, ' ')) AS sc
  FROM dock_readings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, time_interval, sc
                               ORDER BY created_at DESC, id DESC) AS rn
  FROM r)
SELECT station_id, time_interval, max(CASE WHEN rn = 1 THEN station_status END) AS station_status,
       min(available_bikes) AS available_bikes, max(available_docks) AS available_docks,
       count(*) AS reading_count, max(created_at) AS latest_at
FROM ranked
GROUP BY station_id, time_interval, sc
