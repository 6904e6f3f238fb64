SELECT *
FROM appraisals
WHERE purpose = 'Both' AND seriesid IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75')
