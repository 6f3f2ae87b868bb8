-- Daily result counts and mean value per lab test over the whole lab results table.
SELECT CAST(date_result AS DATE) AS day, concept_id, count(*) AS n_results,
       avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS mean_value
FROM lab_results
WHERE date_result IS NOT NULL AND concept_id IS NOT NULL
GROUP BY 1, 2
