-- Extracted lab results whose order's stay id is no loaded visit (every kept stay becomes a visit).
WITH stays AS (
    SELECT DISTINCT sej FROM rss
    WHERE idpat IS NOT NULL AND sej IS NOT NULL AND NOT (idpat = 'IDPAT344036' AND sej = 'SEJ0165083')
), ext AS (
    SELECT d.sej
    FROM lab_results r
    JOIN lab_demands d ON d.id = r.demand_id
    JOIN dict_lab_units u ON u.id = r.unit_id
    JOIN dict_lab_concepts c ON c.id = r.concept_id
), orphans AS (
    SELECT CASE WHEN sej IS NULL THEN 'null_sej' ELSE 'unmatched_sej' END AS reason, sej
    FROM ext WHERE sej IS NULL OR sej NOT IN (SELECT sej FROM stays)
)
SELECT k.reason, count(o.reason) AS n_results, count(DISTINCT o.sej) AS n_stay_ids
FROM (VALUES ('null_sej'), ('unmatched_sej')) AS k(reason)
LEFT JOIN orphans o ON o.reason = k.reason
GROUP BY k.reason
