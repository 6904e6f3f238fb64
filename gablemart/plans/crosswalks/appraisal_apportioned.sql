WITH land AS (
    SELECT geoid_tract_20, geoid_tract_10,
           arealand_shared / sum(arealand_shared) OVER (PARTITION BY geoid_tract_20) AS share
    FROM (SELECT DISTINCT ON (geoid_tract_20, geoid_tract_10) * FROM tract_map ORDER BY line_no)
    WHERE geoid_tract_10 IS NOT NULL AND arealand_shared > 0 AND NOT isnan(arealand_shared)
), homes AS (
    SELECT tract, zip, res_ratio / sum(res_ratio) OVER (PARTITION BY tract) AS share
    FROM (SELECT DISTINCT ON (tract, zip) * FROM tract_zip ORDER BY line_no)
    WHERE zip IS NOT NULL AND res_ratio > 0 AND NOT isnan(res_ratio)
)
SELECT zip, year, sum(value * land.share * homes.share) AS appraisal_count,
       count(DISTINCT appraisals.tract) AS tract_count
FROM appraisals
JOIN land ON geoid_tract_20 = appraisals.tract
JOIN homes ON homes.tract = geoid_tract_10
WHERE purpose = 'Both' AND seriesid = 'COUNT' AND year IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
