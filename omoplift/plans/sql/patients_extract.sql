-- One row per patient of the unit segments: sex of the first segment, earliest birth date.
WITH seg AS (
    SELECT idpat, rumsexe,
           least(rumdentree, rumdsortie) AS d
    FROM rum
), ranked AS (
    SELECT idpat, rumsexe,
           row_number() OVER (PARTITION BY idpat ORDER BY d ASC NULLS LAST, rumsexe ASC NULLS LAST) AS rn
    FROM seg
), bd AS (
    SELECT idpat, min(ddn) AS ddn FROM rss GROUP BY idpat
)
SELECT r.idpat,
       CASE r.rumsexe WHEN 1 THEN 'GENDER:M' WHEN 2 THEN 'GENDER:F' WHEN 3 THEN 'GENDER:I' END AS sexe,
       bd.ddn
FROM ranked r LEFT JOIN bd ON r.idpat = bd.idpat
WHERE r.rn = 1
