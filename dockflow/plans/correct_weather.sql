-- New weather for stale forecast rows whose stored weather changed.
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
SELECT station_id, time_interval, w_summary AS weather_summary, w_precip_intensity AS precip_intensity,
       w_temperature AS temperature, w_humidity AS humidity, w_wind_speed AS wind_speed,
       w_wind_gust AS wind_gust, w_cloud_cover AS cloud_cover, w_status AS weather_status
FROM pairs
