-- Segments, stays and patients per medical unit and month of segment entry.
SELECT um, CAST(date_trunc('month', rumdentree) AS DATE) AS month, count(*) AS n_segments,
       count(DISTINCT sej) AS n_stays, count(DISTINCT idpat) AS n_patients
FROM rum
WHERE um IS NOT NULL AND rumdentree IS NOT NULL
GROUP BY 1, 2
