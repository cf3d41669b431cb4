-- Every hourly element's time as an instant and New York wall-clock text.
WITH r AS (SELECT DISTINCT * FROM weather_replies),
d AS (
  SELECT r.*, CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.hourly.data') = 'ARRAY', false)
                   ELSE false END AS valid
  FROM r),
e AS (
  SELECT d.reply_id, d.zip, d.fetched_at, CAST(t.pos AS INTEGER) AS position,
         json_extract(d.body, '$.hourly.data[' || t.pos || ']') AS h
  FROM d, unnest(range(CAST(CASE WHEN valid THEN json_array_length(body, '$.hourly.data') ELSE 0 END AS BIGINT))) AS t(pos)
  WHERE valid),
m AS (
  SELECT e.*,
         CASE WHEN regexp_full_match(json_extract_string(h, '$.time'), '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(json_extract_string(h, '$.time') AS BIGINT) END AS t,
         json_extract_string(h, '$.summary') AS summary, json_extract_string(h, '$.icon') AS icon,
         json_extract_string(h, '$.precipIntensity') AS precip_intensity_t,
         json_extract_string(h, '$.temperature') AS temperature_t,
         json_extract_string(h, '$.apparentTemperature') AS apparent_temperature_t,
         json_extract_string(h, '$.dewPoint') AS dew_point_t,
         json_extract_string(h, '$.humidity') AS humidity_t,
         json_extract_string(h, '$.windSpeed') AS wind_speed_t,
         json_extract_string(h, '$.windGust') AS wind_gust_t,
         json_extract_string(h, '$.cloudCover') AS cloud_cover_t,
         json_extract_string(h, '$.uvIndex') AS uv_index_t,
         json_extract_string(h, '$.visibility') AS visibility_t,
         json_extract_string(h, '$.ozone') AS ozone_t
  FROM e),
c AS (
  SELECT m.*,
         TRY_CAST(precip_intensity_t AS DOUBLE) IS NOT NULL AS precip_intensity_num, coalesce(abs(TRY_CAST(precip_intensity_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(precip_intensity_t AS DOUBLE)) >= 1000, false) AS precip_intensity_big,
         TRY_CAST(temperature_t AS DOUBLE) IS NOT NULL AS temperature_num, coalesce(abs(TRY_CAST(temperature_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(temperature_t AS DOUBLE)) >= 1000, false) AS temperature_big,
         TRY_CAST(apparent_temperature_t AS DOUBLE) IS NOT NULL AS apparent_temperature_num, coalesce(abs(TRY_CAST(apparent_temperature_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(apparent_temperature_t AS DOUBLE)) >= 1000, false) AS apparent_temperature_big,
         TRY_CAST(dew_point_t AS DOUBLE) IS NOT NULL AS dew_point_num, coalesce(abs(TRY_CAST(dew_point_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(dew_point_t AS DOUBLE)) >= 1000, false) AS dew_point_big,
         TRY_CAST(humidity_t AS DOUBLE) IS NOT NULL AS humidity_num, coalesce(abs(TRY_CAST(humidity_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(humidity_t AS DOUBLE)) >= 1000, false) AS humidity_big,
         TRY_CAST(wind_speed_t AS DOUBLE) IS NOT NULL AS wind_speed_num, coalesce(abs(TRY_CAST(wind_speed_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(wind_speed_t AS DOUBLE)) >= 1000, false) AS wind_speed_big,
         TRY_CAST(wind_gust_t AS DOUBLE) IS NOT NULL AS wind_gust_num, coalesce(abs(TRY_CAST(wind_gust_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(wind_gust_t AS DOUBLE)) >= 1000, false) AS wind_gust_big,
         TRY_CAST(cloud_cover_t AS DOUBLE) IS NOT NULL AS cloud_cover_num, coalesce(abs(TRY_CAST(cloud_cover_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(cloud_cover_t AS DOUBLE)) >= 1000, false) AS cloud_cover_big,
         TRY_CAST(uv_index_t AS DOUBLE) IS NOT NULL AS uv_index_num, coalesce(abs(TRY_CAST(uv_index_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(uv_index_t AS DOUBLE)) >= 1000, false) AS uv_index_big,
         TRY_CAST(visibility_t AS DOUBLE) IS NOT NULL AS visibility_num, coalesce(abs(TRY_CAST(visibility_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(visibility_t AS DOUBLE)) >= 1000, false) AS visibility_big,
         TRY_CAST(ozone_t AS DOUBLE) IS NOT NULL AS ozone_num, coalesce(abs(TRY_CAST(ozone_t AS DECIMAL(38,2))) >= 1000, abs(TRY_CAST(ozone_t AS DOUBLE)) >= 1000, false) AS ozone_big
  FROM m)
SELECT reply_id, position, t AS time, to_timestamp(t) AS instant,
       strftime(timezone('America/New_York', to_timestamp(t)), '%Y-%m-%d %H:%M:%S') AS local_text
FROM c
