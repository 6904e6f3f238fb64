-- uses: tract_routes
SELECT appraisals.*, zip
FROM appraisals
JOIN tract_routes USING (tract)
WHERE zip IS NOT NULL
