-- Weather of readings whose hour is missing, on the line between the hours around the gap.
WITH p AS (SELECT station_id, arg_min(coalesce(zip, ''), id) AS zip FROM station_places GROUP BY station_id),
r AS (SELECT DISTINCT id, zip, created_at FROM dock_readings JOIN p USING (station_id)),
m AS (SELECT r.* FROM r ANTI JOIN weather_hours w ON w.zip = r.zip AND w.timestamp = date_trunc('hour', r.created_at)),
n AS (
  SELECT m.*, a.timestamp AS before_hour, b.timestamp AS after_hour,
         (epoch_us(m.created_at) - epoch_us(a.timestamp)) / (epoch_us(b.timestamp) - epoch_us(a.timestamp)) AS share
  FROM m ASOF JOIN weather_hours a ON m.zip = a.zip AND m.created_at > a.timestamp
         ASOF JOIN weather_hours b ON m.zip = b.zip AND m.created_at < b.timestamp)
SELECT n.id, n.zip, before_hour, after_hour,
       CASE WHEN share <= 0.5 THEN a.summary ELSE b.summary END AS weather_summary,
       a.precip_intensity::DOUBLE + (b.precip_intensity - a.precip_intensity)::DOUBLE * share AS precip_intensity,
       a.temperature::DOUBLE + (b.temperature - a.temperature)::DOUBLE * share AS temperature,
       a.humidity::DOUBLE + (b.humidity - a.humidity)::DOUBLE * share AS humidity,
       a.wind_speed::DOUBLE + (b.wind_speed - a.wind_speed)::DOUBLE * share AS wind_speed,
       a.wind_gust::DOUBLE + (b.wind_gust - a.wind_gust)::DOUBLE * share AS wind_gust,
       a.cloud_cover::DOUBLE + (b.cloud_cover - a.cloud_cover)::DOUBLE * share AS cloud_cover
FROM n JOIN weather_hours a ON a.zip = n.zip AND a.timestamp = before_hour
       JOIN weather_hours b ON b.zip = n.zip AND b.timestamp = after_hour
