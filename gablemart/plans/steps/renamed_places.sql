-- uses: postal_zips
SELECT line_no, zip, place_name AS city, admin_code1 AS state,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude,
       if(isnan(accuracy), NULL, accuracy) AS accuracy
FROM postal_places
JOIN postal_zips USING (line_no)
WHERE zip IS NOT NULL
