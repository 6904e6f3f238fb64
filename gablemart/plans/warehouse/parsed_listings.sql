-- Every listing row with its ZIP and month, each null if unreadable, and with NaN as null.
SELECT line_no, source_file, landed_at, month_date_yyyymm, postal_code,
       line_no = max(line_no) OVER (PARTITION BY source_file) AS is_footer,
       CASE WHEN regexp_full_match(postal_code, ' *[0-9]{1,18} *')
            THEN trim(postal_code)::BIGINT END AS zip,
       CASE WHEN regexp_full_match(month_date_yyyymm, ' *[0-9]{4}(0[1-9]|1[0-2]) *')
                 AND trim(month_date_yyyymm)[1:4] <> '0000'
            THEN make_date(trim(month_date_yyyymm)[1:4]::INT, trim(month_date_yyyymm)[5:6]::INT, 1)
       END AS month_start,
       if(isnan(COLUMNS('^(median|average)_.*|.*_(count|ratio|flag)$')), NULL,
          COLUMNS('^(median|average)_.*|.*_(count|ratio|flag)$')) AS '\0'
FROM listing_months
