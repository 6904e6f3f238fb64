SELECT *
FROM tract_zip
WHERE tract IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tract ORDER BY line_no) = 1
