-- Bikes taken and returned per station and hour, with the hour's weather.
WITH r AS (
  SELECT DISTINCT id, station_id, created_at, available_bikes AS bikes FROM dock_readings WHERE available_bikes >= 0),
k AS (SELECT *, row_number() OVER (PARTITION BY station_id, created_at ORDER BY id) AS rn FROM r),
c AS (
  SELECT station_id, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour,
         bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY created_at) AS change
  FROM k WHERE rn = 1),
h AS (
  SELECT station_id, hour, CAST(sum(CASE WHEN change < 0 THEN -change ELSE 0 END) AS BIGINT) AS bikes_taken,
         CAST(sum(CASE WHEN change > 0 THEN change ELSE 0 END) AS BIGINT) AS bikes_returned
  FROM c WHERE change IS NOT NULL GROUP BY ALL),
p AS (SELECT station_id, arg_min(coalesce(zip, ''), id) AS zip FROM station_places GROUP BY station_id)
SELECT h.*, w.summary AS weather_summary, w.precip_intensity, w.temperature
FROM h LEFT JOIN p USING (station_id) LEFT JOIN weather_hours w ON w.zip = p.zip AND w.timestamp = h.hour
