-- Diagnoses of stays that have at least one unit segment, matched on sej alone.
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
)
SELECT b.idpat, b.sej, b.stay_start, b.stay_end, d.diag, d.rsstypediagnostic
FROM b JOIN diag d ON d.sej = b.sej
WHERE EXISTS (SELECT 1 FROM rum r WHERE r.sej = b.sej)
