-- The fact table's prices above 0, one row per source.
-- uses: house_price_fact
SELECT zip, year, price_source, price
FROM house_price_fact
UNPIVOT (price FOR price_source IN (value_median_uad AS 'appraisal',
                                    zhvi_usd_dominated_zillow AS 'index',
                                    median_list_price_realtor AS 'listing',
                                    median_sale_price_redfin AS 'sale'))
WHERE price > 0
