-- uses: monthly_values
WITH looking_back AS (
    SELECT now.zip, now.month_end, now.home_value, now.month_no - past.month_no AS age,
           past.home_value AS past_value, past.growth
    FROM monthly_values AS now
    JOIN monthly_values AS past
        ON past.zip = now.zip AND now.month_no - past.month_no BETWEEN 0 AND 12
)
SELECT zip, month_end, home_value,
       (count(*) FILTER (age < 12))::INT AS month_count,
       avg(past_value) FILTER (age < 12) AS mean_12m,
       home_value / max(past_value) FILTER (age = 12) AS ratio_12m,
       CASE WHEN count(growth) FILTER (age < 12) >= 6
            THEN stddev_samp(growth) FILTER (age < 12) END AS volatility_12m
FROM looking_back
GROUP BY zip, month_end, home_value
