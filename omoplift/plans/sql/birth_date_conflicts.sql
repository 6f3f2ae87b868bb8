-- Patients whose stay summaries hold two or more distinct birth dates.
SELECT idpat, count(DISTINCT ddn) AS n_dates, min(ddn) AS min_ddn, max(ddn) AS max_ddn
FROM rss
WHERE idpat IS NOT NULL AND ddn IS NOT NULL
GROUP BY idpat
HAVING count(DISTINCT ddn) >= 2
