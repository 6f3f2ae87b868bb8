-- Dirty source rows per table and issue.
SELECT 'rss' AS table_name, 'reversed_dates' AS issue, count(*) FILTER (WHERE rssdentree > rssdsortie) AS n_rows FROM rss
UNION ALL SELECT 'rss', 'null_entry', count(*) FILTER (WHERE rssdentree IS NULL) FROM rss
UNION ALL SELECT 'rss', 'null_exit', count(*) FILTER (WHERE rssdsortie IS NULL) FROM rss
UNION ALL SELECT 'rss', 'null_key', count(*) FILTER (WHERE idpat IS NULL OR sej IS NULL) FROM rss
UNION ALL SELECT 'rum', 'null_entry', count(*) FILTER (WHERE rumdentree IS NULL) FROM rum
UNION ALL SELECT 'rum', 'null_exit', count(*) FILTER (WHERE rumdsortie IS NULL) FROM rum
UNION ALL SELECT 'rum', 'unknown_sex', count(*) FILTER (WHERE rumsexe IS NULL OR rumsexe NOT IN (1, 2, 3)) FROM rum
UNION ALL SELECT 'diag', 'unknown_type',
                 count(*) FILTER (WHERE rsstypediagnostic IS NULL OR rsstypediagnostic NOT IN ('DP', 'DR', 'DAS', 'DAD')) FROM diag
UNION ALL SELECT 'diag', 'null_code', count(*) FILTER (WHERE diag IS NULL) FROM diag
UNION ALL SELECT 'lab_results', 'unknown_demand',
                 count(*) FILTER (WHERE demand_id IS NULL OR demand_id NOT IN (SELECT id FROM lab_demands)) FROM lab_results
UNION ALL SELECT 'lab_results', 'unknown_test',
                 count(*) FILTER (WHERE concept_id IS NULL OR concept_id NOT IN (SELECT id FROM dict_lab_concepts)) FROM lab_results
UNION ALL SELECT 'lab_results', 'unknown_unit',
                 count(*) FILTER (WHERE unit_id IS NULL OR unit_id NOT IN (SELECT id FROM dict_lab_units)) FROM lab_results
UNION ALL SELECT 'lab_results', 'null_value', count(*) FILTER (WHERE value IS NULL OR isnan(value)) FROM lab_results
