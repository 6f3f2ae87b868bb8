-- Lab dictionary units spelled several ways (edge spaces, case, micro sign against Greek mu), results per spelling.
WITH per_unit AS (
    SELECT unit_id, count(*) AS n FROM lab_results WHERE unit_id IS NOT NULL GROUP BY unit_id
), names AS (
    SELECT id, unit_name,
           lower(replace(regexp_replace(unit_name, '^\s+|\s+$', '', 'g'), chr(181), chr(956))) AS unit_key
    FROM dict_lab_units WHERE unit_name IS NOT NULL
), counted AS (
    SELECT unit_key, unit_name, count(*) AS n_units, coalesce(sum(p.n), 0) AS n_results
    FROM names LEFT JOIN per_unit p ON p.unit_id = names.id
    GROUP BY unit_key, unit_name
)
SELECT unit_key, unit_name, n_units, n_results FROM counted
WHERE unit_key IN (SELECT unit_key FROM counted GROUP BY unit_key HAVING count(*) > 1)
