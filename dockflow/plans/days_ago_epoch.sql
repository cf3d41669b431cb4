-- Each distinct reply's fetch time in whole epoch seconds.
SELECT DISTINCT reply_id, fetched_at, CAST(floor(epoch(fetched_at)) AS BIGINT) AS request_epoch
FROM weather_replies
