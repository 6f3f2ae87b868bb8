-- Patients with two or more distinct sex codes, and the code the person load keeps.
WITH seg AS (
    SELECT idpat, rumsexe,
           least(rumdentree, rumdsortie) AS d
    FROM rum
), first AS (
    SELECT idpat, rumsexe FROM (
        SELECT idpat, rumsexe,
               row_number() OVER (PARTITION BY idpat ORDER BY d ASC NULLS LAST, rumsexe ASC NULLS LAST) AS rn
        FROM seg) t
    WHERE rn = 1
), codes AS (
    SELECT idpat, count(DISTINCT rumsexe) AS n_codes FROM rum WHERE rumsexe IS NOT NULL
    GROUP BY idpat HAVING count(DISTINCT rumsexe) >= 2
)
SELECT c.idpat, c.n_codes,
       CASE f.rumsexe WHEN 1 THEN 'GENDER:M' WHEN 2 THEN 'GENDER:F' WHEN 3 THEN 'GENDER:I' END AS chosen_sexe
FROM codes c LEFT JOIN first f ON f.idpat IS NOT DISTINCT FROM c.idpat
