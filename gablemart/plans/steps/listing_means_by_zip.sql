-- uses: kept_listings
SELECT zip, avg(COLUMNS('^(median|average)_.*|.*_(count|ratio|flag)$')) AS '\0'
FROM kept_listings
GROUP BY zip
