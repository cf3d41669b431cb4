-- Per located zip the 'lat,lon,epoch' request for the registry's latest update time.
WITH samples AS (
  SELECT zip, arg_min(station_id, id) AS station_id, min(id) AS place_id
  FROM station_places WHERE zip IS NOT NULL GROUP BY zip)
SELECT s.zip, s.station_id,
       CAST(r.latitude AS VARCHAR) || ',' || CAST(r.longitude AS VARCHAR) || ',' ||
       CAST(CAST(floor(epoch((SELECT max(updated_at) FROM station_registry))) AS BIGINT) AS VARCHAR) AS request_key
FROM samples s JOIN station_registry r ON r.id = s.station_id
WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
