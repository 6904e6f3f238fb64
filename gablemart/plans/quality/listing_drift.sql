-- uses: kept_listings
WITH cells AS (
         SELECT month_start, measure, value
         FROM (SELECT month_start, COLUMNS('^(median|average)_.*|.*_(count|ratio)$')
               FROM kept_listings)
         UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (month_start))))),
     sides AS (
         SELECT *, true AS is_own FROM cells
         UNION ALL SELECT (month_start + INTERVAL 1 YEAR)::DATE, measure, value, false FROM cells),
     shares AS (
         SELECT *,
                count(value) FILTER (is_own) OVER up_to
                    / nullif(count(value) FILTER (is_own) OVER whole, 0) AS own_share,
                count(value) FILTER (NOT is_own) OVER up_to
                    / nullif(count(value) FILTER (NOT is_own) OVER whole, 0) AS base_share
         FROM sides
         WINDOW whole AS (PARTITION BY month_start, measure),
                up_to AS (PARTITION BY month_start, measure ORDER BY value))
SELECT month_start, measure, count(value) FILTER (is_own) AS value_count,
       count(value) FILTER (NOT is_own) AS base_count,
       value_count / count(*) FILTER (is_own) AS filled_share,
       max(abs(own_share - base_share)) AS ks_distance
FROM shares
GROUP BY month_start, measure
HAVING count(DISTINCT is_own) = 2
