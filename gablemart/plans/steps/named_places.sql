-- uses: dimension_rows
SELECT * EXCLUDE (line_no, legacy_metro, legacy_county)
FROM dimension_rows
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY line_no) = 1
