-- uses: unpivot_dates
SELECT zip, year(month_end)::INT AS year, avg(home_value) AS zhvi_usd_dominated
FROM unpivot_dates
WHERE zip IS NOT NULL
GROUP BY ALL
