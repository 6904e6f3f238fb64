-- uses: tract_routes
SELECT appraisals.*, tract_10
FROM appraisals
JOIN tract_routes USING (tract)
WHERE tract_10 IS NOT NULL
