-- Every reading with the weather of its zip in the same UTC hour.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
                          FROM station_places) WHERE rn = 1)
SELECT d.id, p.zip, w.summary, w.temperature, w.status
FROM (SELECT DISTINCT id, station_id, created_at FROM dock_readings) d
LEFT JOIN p ON p.station_id = d.station_id
LEFT JOIN weather_hours w
       ON w.zip = p.zip AND w.timestamp = to_timestamp(floor(epoch(d.created_at) / 3600) * 3600)
