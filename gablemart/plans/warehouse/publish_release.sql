-- The first release that is offered to an empty folder.
-- uses: quality_gate, sales_zip_year
SELECT 1 AS release_no, table_name, verdict, if(passed, 'published', 'held') AS action,
       if(passed, 1, NULL) AS live_release, if(passed, row_count, NULL) AS row_count,
       if(passed AND table_name = 'house_price_table',
          (SELECT sum(homes_sold) FROM sales_zip_year), NULL) AS homes_sold
FROM (SELECT *, bool_and(verdict = 'pass') OVER () AS passed FROM quality_gate)
