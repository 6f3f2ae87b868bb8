-- Lab results with their order, unit and test; an unknown key drops the result.
SELECT d.idpat, d.sej, r.date_result, r.value, u.unit_name, c.norm_lower, c.norm_upper,
       c.concept_name AS source_concept_name, r.verbatim, r.concept_id AS source_concept_code
FROM lab_results r
JOIN lab_demands d ON d.id = r.demand_id
JOIN dict_lab_units u ON u.id = r.unit_id
JOIN dict_lab_concepts c ON c.id = r.concept_id
