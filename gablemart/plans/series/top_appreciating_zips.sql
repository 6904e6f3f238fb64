-- uses: monthly_values
SELECT now.state, year(now.month_end)::INT AS year,
       (row_number() OVER (PARTITION BY now.state, now.month_end
                           ORDER BY now.home_value / past.home_value DESC, now.zip))::INT
           AS rank_no,
       now.zip, now.home_value, now.home_value / past.home_value AS growth_ratio
FROM monthly_values AS now
JOIN monthly_values AS past ON past.zip = now.zip AND past.month_no = now.month_no - 12
WHERE month(now.month_end) = 12 AND now.state IS NOT NULL
QUALIFY rank_no <= 10
