SELECT line_no, period_end, year(period_end)::INT AS year
FROM sale_periods
