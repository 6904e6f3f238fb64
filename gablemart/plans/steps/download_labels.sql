SELECT file_id, feed, strftime(fetched_at, '%Y-%m-%d_%H-%M-%S') AS snapshot_label
FROM raw_files
