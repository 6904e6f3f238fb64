-- uses: dimension_rows
SELECT * EXCLUDE (line_no)
FROM dimension_rows
