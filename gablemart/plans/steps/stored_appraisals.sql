SELECT *
FROM appraisals
