-- uses: house_price_fact, kept_listings, parsed_sales
WITH arrivals AS (
    SELECT zip, year(month_start) AS year, landed_at AS arrived FROM kept_listings
    UNION ALL
    SELECT zip, year, last_updated FROM parsed_sales
), batches AS (
    SELECT zip, year,
           max(CASE WHEN arrived < TIMESTAMP '2022-11-01' THEN 0
                    WHEN arrived < TIMESTAMP '2022-12-01' THEN 1
                    WHEN arrived < TIMESTAMP '2023-01-01' THEN 2
                    ELSE 3 END) AS batch
    FROM arrivals
    GROUP BY ALL
)
SELECT house_price_fact.*, coalesce(batch, 0) AS last_batch
FROM house_price_fact
LEFT JOIN batches USING (zip, year)
