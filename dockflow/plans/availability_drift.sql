-- Clock hours whose stored availability differs from a rebuild.
WITH r AS (
  SELECT DISTINCT d.id, d.station_id, d.available_bikes, d.available_docks, d.station_status,
         d.created_at, s.name, s.latitude, s.longitude,
         to_timestamp(floor(epoch(d.created_at) / 900) * 900) AS ti,
         lower(rtrim(d.station_status, ' ')) AS sc
  FROM dock_readings d
  JOIN station_registry s ON s.id = d.station_id
  WHERE epoch_us(d.created_at) % 3600000000 <> 0),
win AS (
  SELECT station_id, ti, sc AS win_sc, station_status AS win_status
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, ti ORDER BY created_at DESC, id DESC) AS rn
        FROM r)
  WHERE rn = 1),
g AS (
  SELECT r.station_id, r.ti, win.win_status, any_value(r.name) AS name,
         any_value(r.latitude) AS latitude, any_value(r.longitude) AS longitude,
         min(r.available_bikes) AS bikes, max(r.available_docks) AS docks
  FROM r JOIN win ON r.station_id = win.station_id AND r.ti = win.ti
                 AND r.sc IS NOT DISTINCT FROM win.win_sc
  GROUP BY r.station_id, r.ti, win.win_status),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY id) AS rn
                     FROM station_places) WHERE rn = 1),
rows AS (
  SELECT g.station_id, g.ti AS time_interval,
         CASE WHEN a.station_id IS NOT NULL THEN a.station_name ELSE g.name END AS station_name,
         g.win_status AS station_status, g.latitude, g.longitude, p.zip, p.borough, p.hood_1 AS hood,
         CAST(g.bikes AS INTEGER) AS available_bikes, CAST(g.docks AS INTEGER) AS available_docks,
         w.summary AS weather_summary, w.precip_intensity, w.temperature, w.humidity, w.wind_speed,
         w.wind_gust, w.cloud_cover, w.status AS weather_status
  FROM g
  LEFT JOIN p ON p.station_id = g.station_id
  LEFT JOIN weather_hours w ON w.zip = p.zip AND w.timestamp = to_timestamp(floor(epoch(g.ti) / 3600) * 3600)
  LEFT JOIN availability_15m a ON a.station_id = g.station_id AND a.time_interval = g.ti),
k AS (
  SELECT to_timestamp(floor(epoch(coalesce(n.time_interval, a.time_interval)) / 3600) * 3600) AS hour,
         a.station_id IS NULL AS missing, n.station_id IS NULL AS extra,
         n.station_status IS DISTINCT FROM a.station_status OR n.latitude IS DISTINCT FROM a.latitude OR n.longitude IS DISTINCT FROM a.longitude OR n.zip IS DISTINCT FROM a.zip OR n.borough IS DISTINCT FROM a.borough OR n.hood IS DISTINCT FROM a.hood OR n.available_bikes IS DISTINCT FROM a.available_bikes OR n.available_docks IS DISTINCT FROM a.available_docks OR n.weather_summary IS DISTINCT FROM a.weather_summary OR n.precip_intensity IS DISTINCT FROM a.precip_intensity OR n.temperature IS DISTINCT FROM a.temperature OR n.humidity IS DISTINCT FROM a.humidity OR n.wind_speed IS DISTINCT FROM a.wind_speed OR n.wind_gust IS DISTINCT FROM a.wind_gust OR n.cloud_cover IS DISTINCT FROM a.cloud_cover OR n.weather_status IS DISTINCT FROM a.weather_status AS differs
  FROM (SELECT * FROM rows WHERE station_name IS NOT NULL) n
  FULL JOIN availability_15m a ON a.station_id = n.station_id AND a.time_interval = n.time_interval)
SELECT hour, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing AND NOT extra AND differs) AS stale_count,
       count(*) FILTER (extra) AS extra_count
FROM k GROUP BY hour HAVING count(*) FILTER (missing OR extra OR differs) > 0
