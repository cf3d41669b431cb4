-- When each station went out of service or came back, and for how long.
WITH r AS (
  SELECT DISTINCT id, station_id, created_at, lower(rtrim(station_status, ' ')) AS st FROM dock_readings),
k AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, created_at ORDER BY id) AS rn
  FROM r WHERE st IN ('in service', 'not in service')),
p AS (SELECT *, lag(st) OVER (PARTITION BY station_id ORDER BY created_at) AS before FROM k WHERE rn = 1)
SELECT station_id, created_at AS changed_at, st = 'in service' AS in_service,
       date_diff('second', created_at, lead(created_at) OVER (PARTITION BY station_id ORDER BY created_at)) AS lasted_seconds
FROM p WHERE before <> st
