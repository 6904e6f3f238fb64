-- uses: house_price_fact, zip_dimension
SELECT zip,
       CASE WHEN places IS NULL THEN 'no_dimension_row'
            WHEN facts IS NULL THEN 'no_fact_row'
            ELSE 'several_dimension_rows' END AS problem,
       coalesce(facts, 0) AS fact_rows,
       coalesce(places, 0) AS dimension_rows,
       coalesce(facts * (places - 1), 0) AS extra_rows
FROM (SELECT zip, count(*) AS facts FROM house_price_fact GROUP BY zip)
FULL JOIN (SELECT zip, count(*) AS places FROM zip_dimension GROUP BY zip) USING (zip)
WHERE facts IS NULL OR places IS DISTINCT FROM 1
