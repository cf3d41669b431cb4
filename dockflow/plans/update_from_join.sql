-- The availability table after applying the weather corrections.
WITH stale AS (
  SELECT * FROM availability_15m
  WHERE lower(rtrim(weather_status, ' ')) = 'predicted'
    AND time_interval < (SELECT max(updated_at) FROM availability_15m)),
pairs AS (
  SELECT a.*, w.summary AS w_summary, w.precip_intensity AS w_precip_intensity, w.temperature AS w_temperature,
         w.humidity AS w_humidity, w.wind_speed AS w_wind_speed, w.wind_gust AS w_wind_gust,
         w.cloud_cover AS w_cloud_cover, w.status AS w_status
  FROM stale a JOIN weather_hours w
    ON w.zip = a.zip AND w.timestamp = to_timestamp(floor(epoch(a.time_interval) / 3600) * 3600)
  WHERE coalesce(lower(rtrim(a.weather_status, ' ')) <> lower(rtrim(w.status, ' ')), false)
     OR coalesce(a.temperature <> w.temperature, false))
SELECT a.station_id, a.time_interval, a.station_name, a.station_status, a.zip, a.available_bikes,
       a.available_docks,
       CASE WHEN p.station_id IS NULL THEN a.weather_summary ELSE p.w_summary END AS weather_summary,
       CASE WHEN p.station_id IS NULL THEN a.precip_intensity ELSE p.w_precip_intensity END AS precip_intensity,
       CASE WHEN p.station_id IS NULL THEN a.temperature ELSE p.w_temperature END AS temperature,
       CASE WHEN p.station_id IS NULL THEN a.humidity ELSE p.w_humidity END AS humidity,
       CASE WHEN p.station_id IS NULL THEN a.wind_speed ELSE p.w_wind_speed END AS wind_speed,
       CASE WHEN p.station_id IS NULL THEN a.wind_gust ELSE p.w_wind_gust END AS wind_gust,
       CASE WHEN p.station_id IS NULL THEN a.cloud_cover ELSE p.w_cloud_cover END AS cloud_cover,
       CASE WHEN p.station_id IS NULL THEN a.weather_status ELSE p.w_status END AS weather_status
FROM availability_15m a
LEFT JOIN pairs p ON p.station_id = a.station_id AND p.time_interval = a.time_interval
