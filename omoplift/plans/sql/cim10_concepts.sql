-- Local concepts of one vocabulary as registered by the full terminology load.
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
)
SELECT concept_id, name AS concept_name, domain AS domain_id, vocab AS vocabulary_id,
       class AS concept_class_id, CAST(NULL AS VARCHAR) AS standard_concept, code AS concept_code,
       DATE '2020-01-01' AS valid_start_date, DATE '2099-12-31' AS valid_end_date,
       CAST(NULL AS VARCHAR) AS invalid_reason
FROM local WHERE load = 9
