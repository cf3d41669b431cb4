-- Creation and change times of every station after merging all polls at the latest poll time.
WITH s AS (SELECT DISTINCT * FROM feed_snapshots),
d AS (
  SELECT s.*, json_valid(data) AS is_json,
         CASE WHEN json_valid(data) THEN coalesce(json_type(data, '$.stationBeanList') = 'ARRAY', false)
              ELSE false END AS valid
  FROM s),
e AS (
  SELECT d.snapshot_id, d.fetched_at, CAST(t.pos AS INTEGER) AS position,
         json_extract(d.data, '$.stationBeanList[' || t.pos || ']') AS e
  FROM d, unnest(range(CAST(CASE WHEN d.valid THEN json_array_length(d.data, '$.stationBeanList') ELSE 0 END AS BIGINT))) AS t(pos)
  WHERE d.valid),
f AS (
  SELECT e.*,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.id'), '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS sid,
         json_extract_string(e, '$.availableBikes') AS bikes_t,
         json_extract_string(e, '$.availableDocks') AS docks_t
  FROM e),
g AS (
  SELECT f.*,
         CASE WHEN regexp_full_match(bikes_t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(bikes_t AS INTEGER) END AS bikes32,
         CASE WHEN regexp_full_match(docks_t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(docks_t AS INTEGER) END AS docks32,
         CASE WHEN regexp_full_match(bikes_t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(bikes_t AS BIGINT) END AS bikes64,
         CASE WHEN regexp_full_match(docks_t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(docks_t AS BIGINT) END AS docks64,
         coalesce(abs(TRY_CAST(json_extract_string(e, '$.latitude') AS DECIMAL(38,8))) >= 100,
                  abs(TRY_CAST(json_extract_string(e, '$.latitude') AS DOUBLE)) >= 100, false)
         OR coalesce(abs(TRY_CAST(json_extract_string(e, '$.longitude') AS DECIMAL(38,8))) >= 100,
                  abs(TRY_CAST(json_extract_string(e, '$.longitude') AS DOUBLE)) >= 100, false) AS bad_coord,
         coalesce(length(json_extract_string(e, '$.stationName')) > 255, false) AS long_name,
         coalesce(length(json_extract_string(e, '$.stationName')) > 255
               OR length(json_extract_string(e, '$.statusValue')) > 255
               OR length(json_extract_string(e, '$.stAddress1')) > 255
               OR length(json_extract_string(e, '$.stAddress2')) > 255
               OR length(json_extract_string(e, '$.city')) > 255
               OR length(json_extract_string(e, '$.postalCode')) > 255
               OR length(json_extract_string(e, '$.location')) > 255
               OR length(json_extract_string(e, '$.altitude')) > 255
               OR length(json_extract_string(e, '$.landMark')) > 255
               OR length(json_extract_string(e, '$.lastCommunicationTime')) > 255, false) AS long_text
  FROM f),
h AS (
  SELECT g.*, (bikes_t IS NOT NULL AND bikes32 IS NULL) OR (docks_t IS NOT NULL AND docks32 IS NULL) AS bad_counts
  FROM g)
,acc AS (
  SELECT sid AS id, fetched_at, snapshot_id, position, json_extract_string(e, '$.stationName') AS name,
       TRY_CAST(json_extract_string(e, '$.latitude') AS DECIMAL(10,8)) AS latitude,
       TRY_CAST(json_extract_string(e, '$.longitude') AS DECIMAL(10,8)) AS longitude,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.statusKey'), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(json_extract_string(e, '$.statusKey') AS INTEGER) END AS status_key,
       json_extract_string(e, '$.postalCode') AS postal_code,
       json_extract_string(e, '$.stAddress1') AS st_address_1,
       json_extract_string(e, '$.stAddress2') AS st_address_2,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.totalDocks'), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(json_extract_string(e, '$.totalDocks') AS INTEGER) END AS total_docks,
       json_extract_string(e, '$.statusValue') AS status,
       json_extract_string(e, '$.altitude') AS altitude,
       json_extract_string(e, '$.location') AS location,
       json_extract_string(e, '$.landMark') AS land_mark,
       json_extract_string(e, '$.city') AS city,
       TRY_CAST(json_extract_string(e, '$.testStation') AS BOOLEAN) AS is_test_station
  FROM h WHERE sid IS NOT NULL AND NOT bad_coord AND NOT long_name),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT acc.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, snapshot_id DESC, position DESC) AS rn,
           min(fetched_at) OVER (PARTITION BY id) AS first_seen, max(fetched_at) OVER (PARTITION BY id) AS last_seen
    FROM acc) WHERE rn = 1)
, clock AS (SELECT max(fetched_at) AS now FROM feed_snapshots)
SELECT r.id, r.created_at,
       CASE WHEN w.id IS NOT NULL AND (w.name IS DISTINCT FROM r.name
      OR w.latitude IS DISTINCT FROM r.latitude
      OR w.longitude IS DISTINCT FROM r.longitude
      OR w.status_key IS DISTINCT FROM r.status_key
      OR w.postal_code IS DISTINCT FROM r.postal_code
      OR w.st_address_1 IS DISTINCT FROM r.st_address_1
      OR w.st_address_2 IS DISTINCT FROM r.st_address_2
      OR w.total_docks IS DISTINCT FROM r.total_docks
      OR w.status IS DISTINCT FROM r.status
      OR w.altitude IS DISTINCT FROM r.altitude
      OR w.location IS DISTINCT FROM r.location
      OR w.land_mark IS DISTINCT FROM r.land_mark
      OR w.city IS DISTINCT FROM r.city
      OR w.is_test_station IS DISTINCT FROM r.is_test_station) THEN (SELECT now FROM clock) ELSE r.updated_at END AS updated_at
FROM station_registry r LEFT JOIN win w ON w.id = r.id
UNION ALL
SELECT w.id, (SELECT now FROM clock), (SELECT now FROM clock)
FROM win w WHERE NOT EXISTS (SELECT 1 FROM station_registry r WHERE r.id = w.id)
