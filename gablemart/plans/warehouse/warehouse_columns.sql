-- Rows, filled values and their sum for every column of the three stored tables.
-- uses: appraisal_zip_year, house_price_fact, zip_dimension
WITH staging AS (
    SELECT [count(*), count(COLUMNS(*)), sum(COLUMNS(*)::DOUBLE)] AS '\0' FROM appraisal_zip_year
), fact AS (
    SELECT [count(*), count(COLUMNS(*)), sum(COLUMNS(*)::DOUBLE)] AS '\0' FROM house_price_fact
), dimension_numbers AS (
    SELECT [count(*), count(COLUMNS(*)), sum(COLUMNS(*)::DOUBLE)] AS '\0'
    FROM (SELECT zip, latitude, longitude, accuracy FROM zip_dimension)
), dimension_texts AS (
    SELECT [count(*), count(COLUMNS(*)), NULL::DOUBLE] AS '\0'
    FROM (SELECT city, state, metro, county FROM zip_dimension)
), described AS (
    SELECT 'zip_uad_table' AS table_name, * FROM (UNPIVOT staging ON COLUMNS(*))
    UNION ALL SELECT 'house_price_table', * FROM (UNPIVOT fact ON COLUMNS(*))
    UNION ALL SELECT 'zipcode_table', * FROM (UNPIVOT dimension_numbers ON COLUMNS(*))
    UNION ALL SELECT 'zipcode_table', * FROM (UNPIVOT dimension_texts ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1]::BIGINT AS row_count,
       value[2]::BIGINT AS filled_count, value[3] AS total
FROM described
