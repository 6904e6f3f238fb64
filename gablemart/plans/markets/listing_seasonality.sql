-- uses: kept_listings
WITH latest AS (
    SELECT zip, month_start, new_listing_count AS listed
    FROM kept_listings
    QUALIFY row_number() OVER (PARTITION BY zip, month_start
                               ORDER BY landed_at DESC, line_no DESC) = 1
), complete AS (
    SELECT *, avg(listed) OVER zip_year AS usual
    FROM latest
    WHERE listed >= 0
    WINDOW zip_year AS (PARTITION BY zip, year(month_start))
    QUALIFY count(*) OVER zip_year = 12 AND usual > 0
)
SELECT zip, month(month_start)::INT AS month_no, avg(listed / usual) AS seasonal_factor,
       count(*)::INT AS year_count
FROM complete
GROUP BY ALL
