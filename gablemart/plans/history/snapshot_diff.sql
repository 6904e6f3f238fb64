-- uses: write_snapshot_history
WITH figures AS (
    SELECT *
    FROM write_snapshot_history
    UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(* EXCLUDE (snapshot_label, zip, year, is_latest))))
)
SELECT zip, year, measure,
       if(earlier.snapshot_label IS NULL, 'added', 'changed') AS change_type,
       earlier.value AS old_value, later.value AS new_value
FROM (SELECT * FROM figures WHERE is_latest) AS later
LEFT JOIN (SELECT * FROM figures WHERE snapshot_label = '2022-01-01_00-00-00') AS earlier
    USING (zip, year, measure)
WHERE (old_value IS NULL) <> (new_value IS NULL)
   OR abs(old_value - new_value) > 1e-9 * greatest(abs(old_value), abs(new_value))
