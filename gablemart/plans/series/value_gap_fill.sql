-- uses: monthly_values
SELECT months.zip,
       last_day(make_date(months.month_no // 12, months.month_no % 12 + 1, 1)) AS month_end,
       earlier.home_value
           + (later.home_value - earlier.home_value) * (months.month_no - earlier.month_no)
             / greatest(later.month_no - earlier.month_no, 1) AS home_value,
       earlier.month_no <> later.month_no AS is_filled
FROM (SELECT zip, unnest(generate_series(min(month_no), max(month_no))) AS month_no
      FROM monthly_values
      GROUP BY zip) AS months
ASOF JOIN monthly_values AS earlier
    ON earlier.zip = months.zip AND earlier.month_no <= months.month_no
ASOF JOIN monthly_values AS later ON later.zip = months.zip AND later.month_no >= months.month_no
