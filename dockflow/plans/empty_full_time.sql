-- Per registered station and UTC day: intervals with a moment without bikes and with a moment without free docks.
WITH lows AS (
  SELECT station_id, to_timestamp(floor(epoch(created_at) / 900) * 900) AS time_interval,
         min(available_bikes) AS bikes, min(available_docks) FILTER (WHERE available_docks >= 0) AS docks
  FROM dock_readings
  WHERE station_id IN (SELECT id FROM station_registry)
  GROUP BY 1, 2)
SELECT station_id, CAST(timezone('UTC', time_interval) AS DATE) AS day, count(*) AS reported_intervals,
       count(*) FILTER (WHERE bikes = 0) AS empty_intervals,
       count(*) FILTER (WHERE docks = 0) AS full_intervals
FROM lows
GROUP BY 1, 2
