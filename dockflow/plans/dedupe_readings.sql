-- One row per reading; re-ingested copies keep the smallest id.
SELECT min(id) AS id, station_id, available_bikes, available_docks, last_communication_time,
       station_status, created_at, count(DISTINCT id) AS copies
FROM dock_readings
GROUP BY station_id, available_bikes, available_docks, last_communication_time, station_status, created_at
