-- uses: parsed_sales
WITH centred AS (
    SELECT line_no, zip, property_type, year, median_sale_price,
           median(median_sale_price) OVER peers AS group_median
    FROM parsed_sales
    WHERE zip IS NOT NULL AND property_type IS NOT NULL AND year IS NOT NULL
      AND median_sale_price IS NOT NULL
    WINDOW peers AS (PARTITION BY zip, property_type, year)
    QUALIFY count(*) OVER peers >= 8
), spread AS (
    SELECT *,
           median(abs(median_sale_price - group_median))
               OVER (PARTITION BY zip, property_type, year) AS group_mad
    FROM centred
)
SELECT *, 0.6745 * (median_sale_price - group_median) / nullif(group_mad, 0) AS robust_score
FROM spread
WHERE abs(robust_score) > 3.5
