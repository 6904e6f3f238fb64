WITH downloads AS (
    SELECT file_id, feed, file_name, octet_length(content) AS byte_count,
           byte_count = content_length AS is_complete,
           row_number() OVER (same_file ORDER BY fetched_at, file_id) AS place,
           count(*) OVER same_file AS attempts
    FROM raw_files
    WINDOW same_file AS (PARTITION BY feed, file_name, octet_length(content) = content_length)
)
SELECT file_id, feed, file_name, byte_count,
       CASE WHEN NOT is_complete THEN 'incomplete' WHEN place = 1 THEN 'landed'
            ELSE 'skipped' END AS status,
       CASE WHEN NOT is_complete THEN 'incomplete' WHEN place = attempts THEN 'landed'
            ELSE 'replaced' END AS status_replacing
FROM downloads
