-- uses: tract_routes
SELECT routes.tract AS tract_20, routes.tract_10, routes.zip,
       CASE WHEN routes.tract_10 IS NULL THEN 'no_2010_tract'
            WHEN routes.zip IS NULL THEN 'no_zip'
            ELSE 'mapped' END AS status,
       count(DISTINCT geoid_tract_10) AS tract_10_options,
       count(DISTINCT tract_zip.zip) AS zip_options
FROM tract_routes AS routes
JOIN tract_map ON geoid_tract_20 = routes.tract
LEFT JOIN tract_zip ON tract_zip.tract = geoid_tract_10
GROUP BY ALL
