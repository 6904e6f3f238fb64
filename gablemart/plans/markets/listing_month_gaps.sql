-- uses: kept_listings
WITH expected AS (
    SELECT zip, max(month_start) AS last_reported,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM kept_listings),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM kept_listings
    GROUP BY zip
), missing AS (
    SELECT *,
           year(month_start) * 12 + month(month_start)
               - row_number() OVER (PARTITION BY zip ORDER BY month_start) AS run
    FROM expected
    ANTI JOIN kept_listings USING (zip, month_start)
)
SELECT zip, min(month_start) AS gap_start, max(month_start) AS gap_end,
       count(*)::INT AS month_count, bool_and(month_start > last_reported) AS is_open
FROM missing
GROUP BY zip, run
