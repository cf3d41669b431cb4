-- Readings with a station id, each id once.
SELECT DISTINCT id, station_id, created_at
FROM dock_readings
WHERE station_id IS NOT NULL
