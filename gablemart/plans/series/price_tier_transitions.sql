-- uses: value_index_zip_year
WITH tiers AS (
    SELECT zip, year,
           1 + 5 * (rank() OVER (PARTITION BY year ORDER BY zhvi_usd_dominated) - 1)
               // count(*) OVER (PARTITION BY year) AS tier
    FROM value_index_zip_year
), moves AS (
    SELECT now.year, past.tier::INT AS from_tier, now.tier::INT AS to_tier, count(*) AS zip_count
    FROM tiers AS now
    JOIN tiers AS past ON past.zip = now.zip AND past.year = now.year - 1
    GROUP BY ALL
)
SELECT *, zip_count / sum(zip_count) OVER (PARTITION BY year, from_tier) AS zip_share
FROM moves
