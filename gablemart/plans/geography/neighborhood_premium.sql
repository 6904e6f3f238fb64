-- uses: zip_distances, value_index_zip_year
SELECT own.zip, own.year, own.zhvi_usd_dominated AS home_value,
       count(*) FILTER (other.zip <> own.zip) AS neighbor_count,
       avg(other.zhvi_usd_dominated) FILTER (other.zip <> own.zip) AS neighbor_value,
       CASE WHEN neighbor_value > 0 THEN home_value / neighbor_value END AS premium_ratio
FROM value_index_zip_year AS own
JOIN zip_distances ON zip_distances.zip = own.zip AND distance_km <= 15
JOIN value_index_zip_year AS other ON other.zip = other_zip AND other.year = own.year
GROUP BY own.zip, own.year, own.zhvi_usd_dominated
