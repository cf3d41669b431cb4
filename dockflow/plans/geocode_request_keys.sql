-- Unlocated stations with their 'lat,lon' request key.
WITH unlocated AS (
  SELECT s.* FROM station_registry s
  WHERE NOT EXISTS (SELECT 1 FROM station_places p WHERE p.station_id = s.id))
SELECT id AS station_id, CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS request_key
FROM unlocated
