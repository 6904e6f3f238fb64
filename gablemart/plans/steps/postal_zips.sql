SELECT line_no, postal_code,
       CASE WHEN regexp_full_match(postal_code, ' *[0-9]{1,18} *')
            THEN trim(postal_code)::BIGINT END AS zip
FROM postal_places
WHERE country_code = 'US'
