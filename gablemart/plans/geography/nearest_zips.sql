-- uses: zip_distances
SELECT zip,
       (row_number() OVER (PARTITION BY zip ORDER BY round(distance_km, 6), other_zip))::INT
           AS rank_no,
       other_zip AS neighbor_zip, distance_km
FROM zip_distances
WHERE other_zip <> zip
QUALIFY rank_no <= 5
