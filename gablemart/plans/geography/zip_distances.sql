-- The haversine distance from every located ZIP to every one, itself included.
-- uses: renamed_places
WITH points AS (
    SELECT zip, radians(latitude) AS north, radians(longitude) AS east
    FROM renamed_places
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY line_no) = 1
)
SELECT a.zip, b.zip AS other_zip,
       2 * 6371 * asin(least(1, sqrt(
           power(sin((b.north - a.north) / 2), 2)
           + cos(a.north) * cos(b.north) * power(sin((b.east - a.east) / 2), 2)))) AS distance_km
FROM points AS a, points AS b
