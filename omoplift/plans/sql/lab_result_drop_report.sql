-- Where each lab result ends up: first reason that applies, and the measurements it yields.
WITH copies AS (SELECT id, count(*) AS n FROM lab_demands GROUP BY id),
r AS (
    SELECT CASE WHEN l.demand_id IS NULL THEN 'null_demand'
                WHEN c.id IS NULL THEN 'unknown_demand'
                WHEN l.concept_id IS NULL THEN 'null_test'
                WHEN l.concept_id NOT IN (SELECT id FROM dict_lab_concepts) THEN 'unknown_test'
                WHEN l.unit_id IS NULL THEN 'null_unit'
                WHEN l.unit_id NOT IN (SELECT id FROM dict_lab_units) THEN 'unknown_unit'
                ELSE 'loaded' END AS reason,
           coalesce(c.n, 0) AS copies
    FROM lab_results l LEFT JOIN copies c ON c.id = l.demand_id
)
SELECT k.reason, count(r.reason) AS n_rows,
       coalesce(sum(CASE WHEN r.reason = 'loaded' THEN r.copies ELSE 0 END), 0) AS n_measurements
FROM (VALUES ('null_demand'), ('unknown_demand'), ('null_test'), ('unknown_test'), ('null_unit'),
             ('unknown_unit'), ('loaded')) AS k(reason)
LEFT JOIN r ON r.reason = k.reason
GROUP BY k.reason
