-- Distinct place zips with their station counts.
SELECT zip, count(DISTINCT station_id) AS station_count FROM station_places GROUP BY zip
