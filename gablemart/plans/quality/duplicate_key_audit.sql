-- uses: source_row_counts
WITH keyed AS (
    SELECT 'appraisals' AS table_name, [tract::TEXT, seriesid, purpose, year::TEXT] AS key,
           t::TEXT AS content
    FROM appraisals AS t
    UNION ALL
    SELECT 'tract_map', [geoid_tract_20::TEXT, geoid_tract_10::TEXT], t::TEXT
    FROM (SELECT * EXCLUDE (line_no) FROM tract_map) AS t
    UNION ALL
    SELECT 'tract_zip', [tract::TEXT, zip::TEXT], t::TEXT
    FROM (SELECT * EXCLUDE (line_no) FROM tract_zip) AS t
    UNION ALL
    SELECT 'listing_months', [postal_code, month_date_yyyymm], t::TEXT
    FROM (SELECT * EXCLUDE (line_no, source_file, landed_at) FROM listing_months) AS t
    UNION ALL
    SELECT 'sale_periods', [table_id::TEXT, property_type, period_end::TEXT], t::TEXT
    FROM (SELECT * EXCLUDE (line_no) FROM sale_periods) AS t
    UNION ALL
    SELECT 'home_values', [regionname::TEXT], t::TEXT
    FROM (SELECT * EXCLUDE (line_no) FROM home_values) AS t
    UNION ALL
    SELECT 'postal_places', [country_code, postal_code, place_name], t::TEXT
    FROM (SELECT * EXCLUDE (line_no) FROM postal_places) AS t
), per_key AS (
    SELECT table_name, key, count(*) AS size, count(DISTINCT content) AS variants
    FROM keyed
    WHERE list_count(key) = len(key)
    GROUP BY ALL
)
SELECT table_name, row_count, (row_count - coalesce(sum(size), 0))::BIGINT AS null_key_rows,
       count(key) AS key_count, count(*) FILTER (size > 1) AS repeated_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys,
       coalesce(max(size), 0) AS max_rows_per_key
FROM source_row_counts
LEFT JOIN per_key USING (table_name)
GROUP BY table_name, row_count
