-- Each 2020 tract's first-listed 2010 tract, and that tract's first-listed ZIP.
SELECT geoid_tract_20 AS tract, geoid_tract_10 AS tract_10, zip
FROM (SELECT DISTINCT ON (geoid_tract_20) * FROM tract_map ORDER BY line_no)
LEFT JOIN (SELECT DISTINCT ON (tract) * FROM tract_zip ORDER BY line_no) AS zips
    ON zips.tract = geoid_tract_10
WHERE geoid_tract_20 IS NOT NULL
