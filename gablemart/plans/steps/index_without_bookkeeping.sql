SELECT * EXCLUDE (regionid, sizerank, regiontype, statename, state)
FROM home_values
