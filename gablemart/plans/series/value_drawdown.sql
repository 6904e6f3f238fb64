-- uses: monthly_values
WITH standings AS (
    SELECT zip, month_end, max(home_value) OVER (PARTITION BY zip ORDER BY month_end) AS peak,
           home_value / peak AS ratio
    FROM monthly_values
), troughs AS (
    SELECT zip, ratio, peak, month_end AS trough
    FROM standings
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY ratio, month_end) = 1
)
SELECT zip, ratio AS trough_ratio,
       min(month_end) FILTER (ratio < 1 AND home_value = peak) AS peak_month,
       CASE WHEN ratio < 1 THEN trough END AS trough_month,
       min(month_end) FILTER (ratio < 1 AND month_end > trough AND home_value >= peak)
           AS recovery_month
FROM troughs
JOIN monthly_values USING (zip)
GROUP BY zip, ratio, trough
