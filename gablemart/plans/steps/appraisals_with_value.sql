SELECT *
FROM appraisals
WHERE NOT isnan(value)
