-- uses: monthly_values
WITH links AS (
    SELECT metro, month_no, count(growth) AS matched_zips,
           coalesce(exp(avg(growth)), 1) AS link_ratio
    FROM (SELECT metro, unnest(generate_series(min(month_no), max(month_no))) AS month_no
          FROM monthly_values
          WHERE metro IS NOT NULL
          GROUP BY metro)
    LEFT JOIN monthly_values USING (metro, month_no)
    GROUP BY ALL
)
SELECT metro, last_day(make_date(month_no // 12, month_no % 12 + 1, 1)) AS month_end, matched_zips,
       link_ratio,
       100 * product(link_ratio) OVER (PARTITION BY metro ORDER BY month_no) AS chain_index
FROM links
