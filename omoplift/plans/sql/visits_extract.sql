-- Stay bounds enriched with the first and last segment of the same stay id.
WITH b AS (
    SELECT idpat, sej, min(s) AS stay_start, max(e) AS stay_end
    FROM (
        SELECT idpat, sej,
               CASE WHEN rssdentree <= rssdsortie THEN rssdentree ELSE rssdsortie END AS s,
               CASE WHEN rssdentree <= rssdsortie THEN rssdsortie ELSE rssdentree END AS e
        FROM rss
        WHERE idpat IS NOT NULL AND sej IS NOT NULL
          AND NOT (idpat = 'IDPAT344036' AND sej = 'SEJ0165083')
    ) t
    GROUP BY idpat, sej
), f AS (
    SELECT sej, um, rummodeentree, ummodehospitalisation,
           row_number() OVER (PARTITION BY sej ORDER BY rumdentree ASC NULLS LAST, um ASC NULLS LAST,
                              rummodeentree ASC NULLS LAST, ummodehospitalisation ASC NULLS LAST) AS rn
    FROM rum WHERE sej IS NOT NULL
), l AS (
    SELECT sej, rummodesortie,
           row_number() OVER (PARTITION BY sej ORDER BY rumdentree DESC NULLS FIRST,
                              rummodesortie ASC NULLS LAST) AS rn
    FROM rum WHERE sej IS NOT NULL
)
SELECT b.idpat, b.sej, b.stay_start, b.stay_end, f.um AS um_entree, f.rummodeentree AS mode_entree,
       l.rummodesortie AS mode_sortie, f.ummodehospitalisation AS um_mode_hospitalisation
FROM b
LEFT JOIN f ON f.sej = b.sej AND f.rn = 1
LEFT JOIN l ON l.sej = b.sej AND l.rn = 1
