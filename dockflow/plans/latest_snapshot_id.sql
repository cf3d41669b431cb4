-- Highest poll id and number of distinct polls.
SELECT max(snapshot_id) AS max_snapshot_id, count(DISTINCT snapshot_id) AS snapshot_count
FROM feed_snapshots
