-- Conditions, persons and visits per condition concept.
WITH cand AS (
    -- Rows each load inserts on a fresh target, tagged with the load's position in the full terminology run.
    SELECT 0 AS load, 'LV_GENDER' AS code, 'Local vocabulary : gender' AS name, 'Metadata' AS domain,
           'None' AS vocab, 'Vocabulary' AS class
    UNION ALL SELECT 1, code, min(label), 'Gender', 'LV_GENDER', 'Gender'
    FROM (VALUES ('GENDER:M', 'Sexe masculin'), ('GENDER:F', 'Sexe féminin'), ('GENDER:I', 'Sexe indéterminé'))
         AS g(code, label) GROUP BY code
    UNION ALL SELECT 2, 'LV_VISIT_FROM', 'Local vocabulary : visit from', 'Metadata', 'None', 'Vocabulary'
    UNION ALL SELECT 3, 'LV_VISIT_TO', 'Local vocabulary : visit to', 'Metadata', 'None', 'Vocabulary'
    UNION ALL SELECT 4, code, min(libelle), 'Visit from', 'LV_VISIT_FROM', 'Visit from'
    FROM dict_mode_ent WHERE code IS NOT NULL GROUP BY code
    UNION ALL SELECT 5, code, min(libelle), 'Visit to', 'LV_VISIT_TO', 'Visit to'
    FROM dict_mode_sor WHERE code IS NOT NULL GROUP BY code
    UNION ALL SELECT 6, 'LV_DIAGNOSTIC_TYPE', 'Local vocabulary : diagnostic type', 'Metadata', 'None', 'Vocabulary'
    UNION ALL SELECT 7, code, min(label), 'Diagnostic type', 'LV_DIAGNOSTIC_TYPE', 'Diagnostic type'
    FROM (VALUES ('DP', 'Diagnostic primaire'), ('DR', 'Diagnostic relié'),
                 ('DAS', 'Diagnostic associé significatif'), ('DAD', 'Diagnostic associé documentaire'))
         AS t(code, label) GROUP BY code
    UNION ALL SELECT 8, 'LV_CIM10', 'Local vocabulary : cim10', 'Metadata', 'None', 'Vocabulary'
    UNION ALL SELECT 9, diag, 'Local_CIM10_' || diag, 'Condition', 'LV_CIM10', 'CIM 10 code'
    FROM diag WHERE diag IS NOT NULL GROUP BY diag
    UNION ALL SELECT 10, 'LV_MEASUREMENT', 'Local vocabulary : measurement', 'Metadata', 'None', 'Vocabulary'
    UNION ALL SELECT 11, CAST(id AS VARCHAR), min(concept_name), 'Measurement', 'LV_MEASUREMENT', 'Lab Test'
    FROM dict_lab_concepts WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT 12, 'LV_UNITS', 'Local vocabulary : units', 'Metadata', 'None', 'Vocabulary'
    UNION ALL SELECT 13, unit_name, 'label_' || unit_name, 'Unit', 'LV_UNITS', 'Unit'
    FROM dict_lab_units WHERE unit_name IS NOT NULL GROUP BY unit_name
), load_sizes AS (
    SELECT load, count(*) AS n FROM cand GROUP BY load
), load_tops AS (
    -- Largest local id before each load: every earlier inserting load used n ids and skipped one.
    SELECT load, 1999999999 + coalesce(sum(n + 1) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS top
    FROM load_sizes
), local AS (
    SELECT t.top + 1 + row_number() OVER (PARTITION BY c.load ORDER BY c.code) AS concept_id,
           c.load, c.code, c.name, c.domain, c.vocab, c.class
    FROM cand c JOIN load_tops t ON t.load = c.load
), sheet AS (
    SELECT trim(regexp_replace(source_concept, '^\s+|\s+$', '', 'g'), '"') AS source_concept,
           trim(regexp_replace(vocabulary_id, '^\s+|\s+$', '', 'g'), '"') AS vocabulary_id,
           CAST(trim(regexp_replace(target_concept_id, '^\s+|\s+$', '', 'g'), '"') AS BIGINT) AS target_concept_id,
           trim(regexp_replace(target_vocabulary_id, '^\s+|\s+$', '', 'g'), '"') AS target_vocabulary_id
    FROM mapping_sheet
), resolved AS (
    SELECT s.source_concept AS source_code, lc.concept_id AS source_concept_id, s.vocabulary_id AS source_vocabulary_id,
           s.target_concept_id, s.target_vocabulary_id
    FROM sheet s JOIN local lc ON lc.vocab = s.vocabulary_id AND lc.code = s.source_concept
    WHERE s.vocabulary_id IN ('LV_GENDER', 'LV_DIAGNOSTIC_TYPE', 'LV_MEASUREMENT', 'LV_UNITS')
), maps_to AS (
    SELECT concept_id_1, concept_id_2 FROM vocab_concept_relationship WHERE relationship_id = 'Maps to'
    UNION
    SELECT source_concept_id, target_concept_id FROM resolved
), std AS (
    SELECT concept_id, domain_id FROM vocab_concept WHERE standard_concept = 'S'
),
status_lookup AS (
    SELECT lc.code AS source_concept_code, lc.concept_id AS source_concept_id,
           CASE WHEN t.concept_id IS NOT NULL THEN t.concept_id END AS target_concept_id
    FROM local lc
    LEFT JOIN maps_to m ON m.concept_id_1 = lc.concept_id
    LEFT JOIN std t ON t.concept_id = m.concept_id_2 AND t.domain_id = 'Condition Status'
    WHERE lc.domain = 'Diagnostic type'
),
crosswalk AS (
    SELECT lc.code AS source_concept_code, lc.concept_id AS source_concept_id, c.concept_id AS cim10_concept_id,
           t.concept_id AS target_concept_id, t.domain_id AS target_domain_id,
           CASE WHEN c.concept_id IS NULL THEN 'no_cim10' WHEN m.concept_id_2 IS NULL THEN 'no_edge'
                ELSE 'no_standard_target' END AS reason
    FROM local lc
    LEFT JOIN vocab_concept c ON c.vocabulary_id = 'CIM10' AND replace(c.concept_code, '.', '') = lc.code
    LEFT JOIN vocab_concept_relationship m ON m.relationship_id = 'Maps to' AND m.concept_id_1 = c.concept_id
    LEFT JOIN std t ON t.concept_id = m.concept_id_2
    WHERE lc.vocab = 'LV_CIM10'
),
b AS (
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
),
persons AS (
    SELECT idpat, row_number() OVER (ORDER BY idpat) AS person_id FROM (SELECT DISTINCT idpat FROM rum) t
),
v AS (
    SELECT row_number() OVER (ORDER BY b.idpat, b.sej) AS visit_occurrence_id, p.person_id,
           b.stay_start, b.stay_end, b.sej
    FROM b LEFT JOIN persons p ON p.idpat = b.idpat
), visit AS (
    SELECT visit_occurrence_id, person_id, stay_start AS visit_start_date, stay_end AS visit_end_date,
           sej AS visit_source_value
    FROM v
),
dx AS (
    SELECT b.idpat, b.sej, b.stay_start, b.stay_end, d.diag, d.rsstypediagnostic
    FROM b JOIN diag d ON d.sej = b.sej
    WHERE EXISTS (SELECT 1 FROM rum r WHERE r.sej = b.sej)
),
cond_rows AS (
    SELECT v.person_id, coalesce(x.target_concept_id, 0) AS condition_concept_id,
           dx.stay_start AS condition_start_date, dx.stay_end AS condition_end_date,
           32810 AS condition_type_concept_id, st.target_concept_id AS condition_status_concept_id,
           CAST(NULL AS BIGINT) AS provider_id, v.visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id,
           dx.diag AS condition_source_value, x.source_concept_id AS condition_source_concept_id,
           dx.rsstypediagnostic AS condition_status_source_value, x.reason
    FROM dx
    JOIN visit v ON v.visit_source_value = dx.sej
    JOIN crosswalk x ON x.source_concept_code = dx.diag
                    AND (x.target_concept_id IS NULL OR x.target_domain_id = 'Condition')
    JOIN status_lookup st ON st.source_concept_code = dx.rsstypediagnostic
), condition AS (
    SELECT row_number() OVER (ORDER BY person_id NULLS LAST, condition_concept_id NULLS LAST,
               condition_start_date NULLS LAST, condition_end_date NULLS LAST, condition_status_concept_id NULLS LAST,
               visit_occurrence_id NULLS LAST, condition_source_value NULLS LAST,
               condition_source_concept_id NULLS LAST, condition_status_source_value NULLS LAST)
               AS condition_occurrence_id,
           person_id, condition_concept_id, condition_start_date, condition_end_date, condition_type_concept_id,
           condition_status_concept_id, provider_id, visit_occurrence_id, visit_detail_id, condition_source_value,
           condition_source_concept_id, condition_status_source_value, reason
    FROM cond_rows
)
SELECT condition_concept_id, count(*) AS n_conditions, count(DISTINCT person_id) AS n_persons,
       count(DISTINCT visit_occurrence_id) AS n_visits
FROM condition GROUP BY 1
