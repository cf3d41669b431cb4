-- The earliest located station of each zip.
WITH samples AS (
  SELECT zip, arg_min(station_id, id) AS station_id, min(id) AS place_id
  FROM station_places WHERE zip IS NOT NULL GROUP BY zip)
SELECT zip, station_id, place_id FROM samples
