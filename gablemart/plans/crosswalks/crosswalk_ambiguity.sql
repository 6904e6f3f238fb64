WITH pairs AS (
    SELECT tract, zip, line_no,
           CASE WHEN zip IS NULL THEN NULL
                WHEN res_ratio > 0 AND NOT isnan(res_ratio) THEN res_ratio
                ELSE 0 END AS share
    FROM tract_zip
    QUALIFY row_number() OVER (PARTITION BY tract, zip ORDER BY line_no) = 1
), listed_first AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY tract ORDER BY line_no) = 1
), largest AS (
    SELECT *, count(*) OVER (PARTITION BY tract) AS zip_count
    FROM pairs
    WHERE zip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tract ORDER BY share DESC, line_no) = 1
)
SELECT tract, zip_count, listed_first.zip AS first_zip, listed_first.share AS first_share,
       largest.zip AS main_zip, largest.share AS main_share,
       coalesce(listed_first.zip = largest.zip, false) AS first_is_main
FROM largest
JOIN listed_first USING (tract)
WHERE zip_count >= 2
