-- Every stored reading row, repeats kept, projected to three columns.
SELECT id, station_id, created_at FROM dock_readings
