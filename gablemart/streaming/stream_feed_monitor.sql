-- uses: parsed_sales
SELECT last_updated::DATE AS release_day, state_code, count(*) AS row_count,
       count(*) - count(median_sale_price) AS missing_price_rows,
       count(*) FILTER (last_updated::DATE - period_end > 45) AS late_rows,
       max(last_updated::DATE - period_end)::INT AS max_delay_days
FROM parsed_sales
WHERE last_updated IS NOT NULL
GROUP BY ALL
