-- Every component of every valid reply with its place-type tags.
WITH r AS (SELECT DISTINCT * FROM geocode_replies),
d AS (
  SELECT r.*, CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.results') = 'ARRAY', false)
                   ELSE false END AS valid
  FROM r),
res AS (
  SELECT d.reply_id, d.station_id, d.fetched_at, d.body, CAST(t.ri AS INTEGER) AS ri,
         '$.results[' || t.ri || '].address_components' AS cpath
  FROM d, unnest(range(CAST(CASE WHEN valid THEN json_array_length(body, '$.results') ELSE 0 END AS BIGINT))) AS t(ri)
  WHERE valid),
comp AS (
  SELECT res.reply_id, res.station_id, res.ri, CAST(u.ci AS INTEGER) AS ci,
         json_extract(res.body, res.cpath || '[' || u.ci || ']') AS c
  FROM res, unnest(range(CAST(CASE WHEN coalesce(json_type(res.body, res.cpath) = 'ARRAY', false)
                                   THEN json_array_length(res.body, res.cpath) ELSE 0 END AS BIGINT))) AS u(ci)),
cc AS (
  SELECT comp.*, json_extract_string(c, '$.short_name') AS short_name,
         json_extract_string(c, '$.long_name') AS long_name,
         coalesce(list_contains(json_extract_string(c, '$.types[*]'), 'postal_code'), false) AS is_postal_code,
         coalesce(list_contains(json_extract_string(c, '$.types[*]'), 'neighborhood'), false) AS is_neighborhood,
         coalesce(list_contains(json_extract_string(c, '$.types[*]'), 'sublocality'), false) AS is_sublocality,
         coalesce(list_contains(json_extract_string(c, '$.types[*]'), 'administrative_area_level_2'), false) AS is_county,
         coalesce(list_contains(json_extract_string(c, '$.types[*]'), 'administrative_area_level_1'), false) AS is_state,
         ri * 1000000 + ci AS ord
  FROM comp),
parts AS (
  SELECT d.reply_id, d.station_id, d.fetched_at,
         arg_min(cc.short_name, cc.ord) FILTER (WHERE cc.is_postal_code AND cc.short_name NOT IN ('', '0')) AS zip,
         arg_min(cc.short_name, cc.ord) FILTER (WHERE cc.is_neighborhood AND cc.short_name NOT IN ('', '0')) AS neighborhood,
         arg_min(cc.short_name, cc.ord) FILTER (WHERE cc.is_sublocality AND cc.short_name NOT IN ('', '0')) AS borough,
         arg_min(cc.short_name, cc.ord) FILTER (WHERE cc.is_county AND cc.short_name NOT IN ('', '0')) AS county,
         arg_min(cc.long_name, cc.ord) FILTER (WHERE cc.is_state AND cc.long_name NOT IN ('', '0')) AS state
  FROM d LEFT JOIN cc ON cc.reply_id = d.reply_id
  WHERE d.valid
  GROUP BY d.reply_id, d.station_id, d.fetched_at),
hoods AS (
  SELECT p.reply_id,
         arg_min(cc.short_name, cc.ord) FILTER (WHERE cc.is_neighborhood AND cc.short_name NOT IN ('', '0')
                                                 AND cc.short_name <> p.neighborhood) AS hood_2
  FROM parts p LEFT JOIN cc ON cc.reply_id = p.reply_id
  GROUP BY p.reply_id),
place AS (
  SELECT p.reply_id, p.station_id, p.fetched_at, p.zip, coalesce(p.neighborhood, p.county) AS hood_1,
         h.hood_2, coalesce(p.borough, p.state) AS borough
  FROM parts p JOIN hoods h ON h.reply_id = p.reply_id)
SELECT reply_id, ri AS result_index, ci AS component_index, is_postal_code, is_neighborhood,
       is_sublocality, is_county, is_state
FROM cc
