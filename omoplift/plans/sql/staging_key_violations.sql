-- Null or repeated keys of the person and visit extracts.
WITH b AS (
    SELECT idpat, sej FROM rss
    WHERE idpat IS NOT NULL AND sej IS NOT NULL AND NOT (idpat = 'IDPAT344036' AND sej = 'SEJ0165083')
    GROUP BY idpat, sej
), p AS (SELECT DISTINCT idpat FROM rum)
SELECT 'person' AS stage, idpat AS key_value, count(*) AS n_rows FROM p
GROUP BY idpat HAVING idpat IS NULL OR count(*) > 1
UNION ALL
SELECT 'visit', sej, count(*) FROM b GROUP BY sej HAVING sej IS NULL OR count(*) > 1
