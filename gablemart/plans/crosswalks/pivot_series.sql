SELECT tract, year, purpose,
       sum(value) FILTER (seriesid = 'COUNT') AS value_count,
       avg(value) FILTER (seriesid = 'MEAN') AS value_mean,
       avg(value) FILTER (seriesid = 'MEDIAN') AS value_median,
       avg(value) FILTER (seriesid = 'P25') AS value_p25,
       avg(value) FILTER (seriesid = 'P75') AS value_p75,
       CASE WHEN value_p25 + value_median + value_p75 IS NOT NULL
            THEN value_p25 <= value_median AND value_median <= value_p75 END AS quartiles_ordered
FROM appraisals
WHERE tract IS NOT NULL AND year IS NOT NULL AND purpose IS NOT NULL AND NOT isnan(value)
  AND seriesid IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75')
GROUP BY tract, year, purpose
