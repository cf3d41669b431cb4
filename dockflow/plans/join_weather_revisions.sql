-- Availability rows paired with the stored weather of their zip and hour.
SELECT a.station_id, a.time_interval, w.timestamp AS weather_timestamp, a.weather_status AS old_status,
       w.status AS new_status, a.temperature AS old_temperature, w.temperature AS new_temperature
FROM availability_15m a JOIN weather_hours w
  ON w.zip = a.zip AND w.timestamp = to_timestamp(floor(epoch(a.time_interval) / 3600) * 3600)
