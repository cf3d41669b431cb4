-- Readings of stations missing from the registry, per station id.
SELECT d.station_id, count(DISTINCT d.id) AS reading_count, min(d.created_at) AS first_at,
       max(d.created_at) AS last_at
FROM dock_readings d
WHERE NOT EXISTS (SELECT 1 FROM station_registry s WHERE s.id = d.station_id)
GROUP BY d.station_id
