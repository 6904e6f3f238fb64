-- uses: tract_routes
SELECT zip, year,
       sum(value) FILTER (seriesid = 'COUNT') AS value_count,
       avg(value) FILTER (seriesid = 'MEAN') AS value_mean,
       avg(value) FILTER (seriesid = 'MEDIAN') AS value_median,
       avg(value) FILTER (seriesid = 'P25') AS value_p25,
       avg(value) FILTER (seriesid = 'P75') AS value_p75
FROM appraisals
JOIN tract_routes USING (tract)
WHERE purpose = 'Both' AND NOT isnan(value) AND year IS NOT NULL AND zip IS NOT NULL
GROUP BY zip, year
HAVING value_count IS NOT NULL
