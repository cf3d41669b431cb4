-- Each station's latest reading by (created_at, id).
SELECT station_id, id, created_at, available_bikes, available_docks, station_status
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY created_at DESC, id DESC) AS rn
      FROM (SELECT DISTINCT * FROM dock_readings))
WHERE rn = 1
