-- Every registered station's 'lat,lon' key.
SELECT id AS station_id, CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS geocode_key
FROM station_registry
