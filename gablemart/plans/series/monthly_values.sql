-- The values above 0 of each ZIP's first-listed row, with their growth on the month before.
-- uses: unpivot_dates
WITH cells AS (
    SELECT zip, state, metro, month_end, year(month_end) * 12 + month(month_end) - 1 AS month_no,
           home_value
    FROM unpivot_dates
    JOIN (SELECT line_no, state
          FROM home_values
          QUALIFY row_number() OVER (PARTITION BY regionname ORDER BY line_no) = 1) USING (line_no)
    WHERE zip IS NOT NULL AND home_value > 0
)
SELECT cells.*, ln(cells.home_value / earlier.home_value) AS growth
FROM cells
LEFT JOIN cells AS earlier ON earlier.zip = cells.zip AND earlier.month_no = cells.month_no - 1
