-- The weather table after merging all landed replies.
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
,
acc AS (
  SELECT zip, to_timestamp(t) AS timestamp, fetched_at, reply_id, position, summary, icon,
       CASE WHEN precip_intensity_num AND NOT precip_intensity_big THEN CAST(TRY_CAST(precip_intensity_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS precip_intensity,
       CASE WHEN temperature_num AND NOT temperature_big THEN CAST(TRY_CAST(temperature_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS temperature,
       CASE WHEN apparent_temperature_num AND NOT apparent_temperature_big THEN CAST(TRY_CAST(apparent_temperature_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS apparent_temperature,
       CASE WHEN dew_point_num AND NOT dew_point_big THEN CAST(TRY_CAST(dew_point_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS dew_point,
       CASE WHEN humidity_num AND NOT humidity_big THEN CAST(TRY_CAST(humidity_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS humidity,
       CASE WHEN wind_speed_num AND NOT wind_speed_big THEN CAST(TRY_CAST(wind_speed_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS wind_speed,
       CASE WHEN wind_gust_num AND NOT wind_gust_big THEN CAST(TRY_CAST(wind_gust_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS wind_gust,
       CASE WHEN cloud_cover_num AND NOT cloud_cover_big THEN CAST(TRY_CAST(cloud_cover_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS cloud_cover,
       CASE WHEN uv_index_num AND NOT uv_index_big THEN CAST(TRY_CAST(uv_index_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS uv_index,
       CASE WHEN visibility_num AND NOT visibility_big THEN CAST(TRY_CAST(visibility_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS visibility,
       CASE WHEN ozone_num AND NOT ozone_big THEN CAST(TRY_CAST(ozone_t AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS ozone,
       CASE WHEN epoch_us(to_timestamp(t)) < epoch_us(fetched_at) - 3600000000 THEN 'observed' ELSE 'predicted' END AS status
  FROM c WHERE (CASE WHEN t IS NULL THEN 'time' WHEN precip_intensity_t IS NULL OR temperature_t IS NULL OR apparent_temperature_t IS NULL OR dew_point_t IS NULL OR humidity_t IS NULL OR wind_speed_t IS NULL OR wind_gust_t IS NULL OR cloud_cover_t IS NULL OR uv_index_t IS NULL OR visibility_t IS NULL OR ozone_t IS NULL THEN 'missing' WHEN NOT precip_intensity_num OR NOT temperature_num OR NOT apparent_temperature_num OR NOT dew_point_num OR NOT humidity_num OR NOT wind_speed_num OR NOT wind_gust_num OR NOT cloud_cover_num OR NOT uv_index_num OR NOT visibility_num OR NOT ozone_num THEN 'type' WHEN precip_intensity_big OR temperature_big OR apparent_temperature_big OR dew_point_big OR humidity_big OR wind_speed_big OR wind_gust_big OR cloud_cover_big OR uv_index_big OR visibility_big OR ozone_big THEN 'range' END) IS NULL),
win AS (
  SELECT * FROM (SELECT acc.*, row_number() OVER (PARTITION BY zip, timestamp
                                                  ORDER BY fetched_at DESC, reply_id DESC, position DESC) AS rn
                 FROM acc) WHERE rn = 1)
SELECT zip, timestamp, summary, icon, precip_intensity, temperature, apparent_temperature, dew_point, humidity, wind_speed, wind_gust, cloud_cover, uv_index, visibility, ozone, status FROM win
UNION ALL
SELECT zip, timestamp, summary, icon, precip_intensity, temperature, apparent_temperature, dew_point, humidity, wind_speed, wind_gust, cloud_cover, uv_index, visibility, ozone, status FROM weather_hours h
WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.zip = h.zip AND win.timestamp = h.timestamp)
