-- Status texts grouped ignoring case, accents and trailing blanks.
SELECT rtrim(strip_accents(lower(station_status)), ' ') AS status_key,
       count(DISTINCT id) AS reading_count, count(DISTINCT station_status) AS variant_count
FROM dock_readings
GROUP BY 1
