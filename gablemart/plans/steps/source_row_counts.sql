SELECT *, row_count > 0 AS has_rows
FROM (SELECT 'appraisals' AS table_name, count(*) AS row_count FROM appraisals
      UNION ALL SELECT 'tract_map', count(*) FROM tract_map
      UNION ALL SELECT 'tract_zip', count(*) FROM tract_zip
      UNION ALL SELECT 'listing_months', count(*) FROM listing_months
      UNION ALL SELECT 'sale_periods', count(*) FROM sale_periods
      UNION ALL SELECT 'home_values', count(*) FROM home_values
      UNION ALL SELECT 'postal_places', count(*) FROM postal_places)
