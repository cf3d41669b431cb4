-- Each zip's sample station with registry coordinates.
WITH samples AS (
  SELECT zip, arg_min(station_id, id) AS station_id, min(id) AS place_id
  FROM station_places WHERE zip IS NOT NULL GROUP BY zip)
SELECT s.zip, s.station_id, r.latitude, r.longitude
FROM samples s JOIN station_registry r ON r.id = s.station_id
