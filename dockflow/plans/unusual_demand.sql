-- Hours in which a station's bikes taken or returned were far from usual.
WITH k AS (
  SELECT station_id, created_at, arg_min(available_bikes, id) AS bikes
  FROM kiosk_readings WHERE available_bikes >= 0 GROUP BY station_id, created_at),
c AS (SELECT station_id, date_trunc('hour', created_at) AS hour,
             bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY created_at) AS change FROM k),
h AS (SELECT station_id, hour, timezone('America/New_York', hour) AS wall,
             sum(greatest(-change, 0)) AS taken, sum(greatest(change, 0)) AS returned
      FROM c WHERE change IS NOT NULL GROUP BY station_id, hour),
v AS (SELECT station_id, hour, wall, 'taken' AS kind, taken AS actual FROM h
      UNION ALL SELECT station_id, hour, wall, 'returned', returned FROM h),
u AS (SELECT *, median(actual) OVER (PARTITION BY station_id, kind, hour(wall), isodow(wall) > 5) AS usual FROM v),
s AS (SELECT *, greatest(median(abs(actual - usual)) OVER (PARTITION BY station_id, kind), 1) AS spread FROM u)
SELECT station_id, hour, kind, CAST(actual AS BIGINT) AS actual, usual, spread
FROM s WHERE abs(actual - usual) > 5 * spread
