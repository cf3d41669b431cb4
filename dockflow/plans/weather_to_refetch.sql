-- Zips and days with hours whose weather is missing or still a forecast.
WITH p AS (SELECT station_id, zip, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn FROM station_places),
n AS (
  SELECT DISTINCT p.zip, to_timestamp(floor(epoch(r.created_at) / 3600) * 3600) AS hour
  FROM dock_readings r JOIN p ON p.station_id = r.station_id AND p.rn = 1 WHERE p.zip IS NOT NULL),
d AS (
  SELECT n.zip, CAST(timezone('America/New_York', n.hour) AS DATE) AS day, w.zip IS NULL AS missing,
         coalesce(lower(rtrim(w.status)) = 'predicted', false) AS forecast
  FROM n LEFT JOIN weather_hours w ON w.zip = n.zip AND w.timestamp = n.hour
  WHERE epoch(n.hour) < (SELECT max(epoch(created_at)) FROM dock_readings) - 3600)
SELECT zip, day, count(*) FILTER (WHERE missing) AS missing_count, count(*) FILTER (WHERE forecast) AS forecast_count
FROM d WHERE missing OR forecast GROUP BY zip, day
