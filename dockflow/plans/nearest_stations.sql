-- Every station's five closest other stations, by comparing all pairs.
WITH s AS (
  SELECT id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM station_registry
  WHERE latitude BETWEEN -90 AND 90 AND longitude IS NOT NULL),
d AS (
  SELECT a.id AS station_id, b.id AS neighbour_id,
         CAST(round(2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM s a JOIN s b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) AS n FROM d)
SELECT station_id, CAST(n AS INTEGER) AS rank, neighbour_id, distance_m FROM r WHERE n <= 5
