-- uses: source_prices
SELECT year, a.price_source AS source_a, b.price_source AS source_b, count(*) AS zip_count,
       median(a.price / b.price) AS median_ratio,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.price) > 1 AND count(DISTINCT b.price) > 1
            THEN corr(ln(a.price), ln(b.price)) END AS log_correlation
FROM source_prices AS a
JOIN source_prices AS b USING (zip, year)
WHERE a.price_source < b.price_source
GROUP BY ALL
