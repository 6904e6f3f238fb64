-- The listing rows without each file's last one.
SELECT *
FROM listing_months
QUALIFY line_no < max(line_no) OVER (PARTITION BY source_file)
