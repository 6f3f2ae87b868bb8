-- Stay envelope per (idpat, sej) after the default exclusion, reversed dates swapped (a null takes the swap).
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
