-- Rows, distinct rows and exact repeats per clinical source table.
SELECT 'rss' AS table_name, (SELECT count(*) FROM rss) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rss)) AS n_distinct,
       (SELECT count(*) FROM rss) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rss)) AS n_repeated
UNION ALL
SELECT 'rum', (SELECT count(*) FROM rum), (SELECT count(*) FROM (SELECT DISTINCT * FROM rum)),
       (SELECT count(*) FROM rum) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rum))
UNION ALL
SELECT 'diag', (SELECT count(*) FROM diag), (SELECT count(*) FROM (SELECT DISTINCT * FROM diag)),
       (SELECT count(*) FROM diag) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diag))
UNION ALL
SELECT 'lab_demands', (SELECT count(*) FROM lab_demands), (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_demands)),
       (SELECT count(*) FROM lab_demands) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_demands))
UNION ALL
SELECT 'lab_results', (SELECT count(*) FROM lab_results), (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results)),
       (SELECT count(*) FROM lab_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results))
