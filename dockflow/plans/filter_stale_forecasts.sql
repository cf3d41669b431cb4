-- Availability rows with forecast weather for past intervals.
SELECT station_id, time_interval, zip, weather_status, temperature
FROM availability_15m
WHERE lower(rtrim(weather_status, ' ')) = 'predicted'
  AND time_interval < (SELECT max(updated_at) FROM availability_15m)
