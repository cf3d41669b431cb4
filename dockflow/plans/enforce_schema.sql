-- Every element with its first failing schema test.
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
SELECT snapshot_id, position,
       CASE WHEN sid IS NULL THEN 'id' WHEN bad_coord THEN 'coordinates' WHEN bad_counts THEN 'counts'
            WHEN long_text THEN 'length' END AS reason
FROM h
