-- uses: house_price_fact, named_places
WITH metros AS (
    SELECT metro, year, count(*) AS zip_count,
           CASE WHEN sum(homes_sold_redfin) > 0
                THEN sum(inventory_redfin) / sum(homes_sold_redfin) END AS supply_ratio,
           CASE WHEN sum(active_list_count_realtor) > 0
                THEN sum(price_reduced_count_realtor) / sum(active_list_count_realtor)
           END AS price_cut_share,
           avg(median_dom_realtor) AS days_on_market
    FROM house_price_fact
    JOIN named_places USING (zip)
    WHERE metro IS NOT NULL
    GROUP BY metro, year
)
SELECT *,
       CASE WHEN supply_ratio IS NOT NULL
            THEN (rank() OVER (PARTITION BY year ORDER BY supply_ratio NULLS LAST))::INT
       END AS heat_rank
FROM metros
