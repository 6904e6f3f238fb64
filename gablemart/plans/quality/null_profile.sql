-- As JSON, the number NaN has no quotes, which tells it from the text 'NaN'.
-- uses: source_row_counts
WITH missing AS (
    SELECT 'appraisals' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(nullif(to_json(COLUMNS(*))::TEXT, 'NaN')) AS '\0'
                   FROM appraisals) ON COLUMNS(*))
    UNION ALL
    SELECT 'tract_map' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(nullif(to_json(COLUMNS(*))::TEXT, 'NaN')) AS '\0'
                   FROM tract_map) ON COLUMNS(*))
    UNION ALL
    SELECT 'tract_zip' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(nullif(to_json(COLUMNS(*))::TEXT, 'NaN')) AS '\0'
                   FROM tract_zip) ON COLUMNS(*))
    UNION ALL
    SELECT 'listing_months' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(nullif(to_json(COLUMNS(*))::TEXT, 'NaN')) AS '\0'
                   FROM listing_months) ON COLUMNS(*))
    UNION ALL
    SELECT 'sale_periods' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(nullif(to_json(COLUMNS(*))::TEXT, 'NaN')) AS '\0'
                   FROM sale_periods) ON COLUMNS(*))
    UNION ALL
    SELECT 'home_values' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(nullif(to_json(COLUMNS(*))::TEXT, 'NaN')) AS '\0'
                   FROM home_values) ON COLUMNS(*))
    UNION ALL
    SELECT 'postal_places' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(nullif(to_json(COLUMNS(*))::TEXT, 'NaN')) AS '\0'
                   FROM postal_places) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, row_count, value AS null_count,
       value / nullif(row_count, 0) AS null_share, row_count > 0 AND value = row_count AS all_null
FROM missing
JOIN source_row_counts USING (table_name)
