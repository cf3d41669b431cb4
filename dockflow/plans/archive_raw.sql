-- Each distinct poll once with its original text and UTC date.
SELECT DISTINCT snapshot_id, fetched_at, data, CAST(timezone('UTC', fetched_at) AS DATE) AS archive_date
FROM feed_snapshots
