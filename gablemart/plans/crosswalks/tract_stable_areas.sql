WITH RECURSIVE links AS (
    SELECT DISTINCT geoid_tract_20 AS tract_20, geoid_tract_10 AS tract_10
    FROM tract_map
    WHERE geoid_tract_20 IS NOT NULL AND geoid_tract_10 IS NOT NULL
), connected(tract_10, other) AS (
    SELECT tract_10, tract_10 FROM links
    UNION
    SELECT connected.tract_10, onward.tract_10
    FROM connected
    JOIN links AS outward ON outward.tract_10 = connected.other
    JOIN links AS onward ON onward.tract_20 = outward.tract_20
), areas AS (
    SELECT tract_10, min(other) AS area_id FROM connected GROUP BY tract_10
), tracts AS (
    SELECT 2010 AS census_year, tract_10 AS tract, area_id FROM areas
    UNION
    SELECT 2020, tract_20, area_id FROM links JOIN areas USING (tract_10)
)
SELECT *,
       count(*) FILTER (census_year = 2010) OVER (PARTITION BY area_id) AS tracts_2010,
       count(*) FILTER (census_year = 2020) OVER (PARTITION BY area_id) AS tracts_2020
FROM tracts
