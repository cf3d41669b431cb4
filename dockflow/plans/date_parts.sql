-- Local calendar parts of each reading in New York time.
SELECT DISTINCT id, created_at,
       CAST(timezone('America/New_York', created_at) AS DATE) AS local_date,
       CAST(hour(timezone('America/New_York', created_at)) AS INTEGER) AS local_hour,
       CAST(day(timezone('America/New_York', created_at)) AS INTEGER) AS local_day
FROM dock_readings
