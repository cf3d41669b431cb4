-- Every reading with the zip, borough and neighbourhood of its first place row.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
                          FROM station_places) WHERE rn = 1)
SELECT d.id, d.station_id, p.zip, p.borough, p.hood_1 AS hood
FROM (SELECT DISTINCT id, station_id FROM dock_readings) d
LEFT JOIN p ON p.station_id = d.station_id
