-- uses: tract_routes
SELECT tract AS tract_20, tract_10, zip, seriesid, purpose, year, value
FROM appraisals
JOIN tract_routes USING (tract)
WHERE zip IS NOT NULL AND NOT isnan(value)
