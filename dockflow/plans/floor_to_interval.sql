-- Each reading with its epoch-aligned 15-minute interval.
SELECT DISTINCT id, created_at, to_timestamp(floor(epoch(created_at) / 900) * 900) AS time_interval
FROM dock_readings
