-- uses: tract_routes
SELECT statepostal, year,
       CASE WHEN value IS NULL OR isnan(value) THEN 'no_value'
            WHEN year IS NULL OR purpose IS DISTINCT FROM 'Both' OR seriesid IS NULL
                 OR seriesid NOT IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75') THEN 'not_selected'
            WHEN tract_10 IS NULL THEN 'no_2010_tract'
            WHEN zip IS NULL THEN 'no_zip'
            ELSE 'mapped' END AS outcome,
       count(*) AS row_count,
       count(DISTINCT tract) AS tract_count,
       coalesce(sum(value) FILTER (seriesid = 'COUNT' AND purpose = 'Both' AND NOT isnan(value)), 0)
           AS appraisal_count
FROM appraisals
LEFT JOIN tract_routes USING (tract)
GROUP BY ALL
