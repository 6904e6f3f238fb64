-- The dimension with the line number of each postal row.
-- uses: renamed_places
SELECT places.*, names.metro, names.countyname AS county, names.city AS legacy_metro,
       names.metro AS legacy_county
FROM renamed_places AS places
LEFT JOIN (SELECT regionname, city, metro, countyname
           FROM home_values
           QUALIFY row_number() OVER (PARTITION BY regionname ORDER BY line_no) = 1) AS names
    ON names.regionname = places.zip
