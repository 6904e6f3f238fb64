SELECT line_no, strptime(heading, 'd_%Y_%m_%d')::DATE AS month_end, regionname AS zip, city, metro,
       countyname AS county, home_value
FROM home_values
UNPIVOT (home_value FOR heading IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
WHERE NOT isnan(home_value)
