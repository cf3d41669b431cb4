-- Place rows per registered station, zero included.
SELECT s.id AS station_id, count(DISTINCT p.id) AS location_count
FROM station_registry s LEFT JOIN station_places p ON p.station_id = s.id
GROUP BY s.id
