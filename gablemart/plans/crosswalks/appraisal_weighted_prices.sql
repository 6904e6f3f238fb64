-- uses: pivot_series, tract_routes
SELECT zip, year, purpose, count(*) AS tract_count, sum(value_count) AS appraisal_count,
       sum(value_count * value_mean) / sum(value_count) AS weighted_mean,
       avg(value_mean) AS unweighted_mean
FROM pivot_series
JOIN tract_routes USING (tract)
WHERE purpose IN ('Both', 'Purchase', 'Refinance') AND value_count > 0 AND value_mean IS NOT NULL
  AND zip IS NOT NULL
GROUP BY ALL
