-- Readings of registered stations with the current name and coordinates.
SELECT d.id, d.station_id, d.created_at, s.name, s.latitude, s.longitude
FROM (SELECT DISTINCT id, station_id, created_at FROM dock_readings) d
JOIN station_registry s ON s.id = d.station_id
