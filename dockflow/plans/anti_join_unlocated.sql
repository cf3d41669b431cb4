-- Registered stations without a place row.
WITH unlocated AS (
  SELECT s.* FROM station_registry s
  WHERE NOT EXISTS (SELECT 1 FROM station_places p WHERE p.station_id = s.id))
SELECT id AS station_id, latitude, longitude FROM unlocated
