-- Earliest non-null birth date per patient over every stay summary.
SELECT idpat, min(ddn) AS ddn
FROM rss
GROUP BY idpat
