-- Raw (code, label, vocabulary) rows offered to the seven local concept loads.
SELECT * FROM (VALUES ('GENDER:M', 'Sexe masculin', 'LV_GENDER'),
                      ('GENDER:F', 'Sexe féminin', 'LV_GENDER'),
                      ('GENDER:I', 'Sexe indéterminé', 'LV_GENDER'),
                      ('DP', 'Diagnostic primaire', 'LV_DIAGNOSTIC_TYPE'),
                      ('DR', 'Diagnostic relié', 'LV_DIAGNOSTIC_TYPE'),
                      ('DAS', 'Diagnostic associé significatif', 'LV_DIAGNOSTIC_TYPE'),
                      ('DAD', 'Diagnostic associé documentaire', 'LV_DIAGNOSTIC_TYPE'))
       AS t(source_code, source_label, vocabulary_id)
UNION ALL SELECT code, libelle, 'LV_VISIT_FROM' FROM dict_mode_ent
UNION ALL SELECT code, libelle, 'LV_VISIT_TO' FROM dict_mode_sor
UNION ALL SELECT diag, 'Local_CIM10_' || coalesce(diag, ''), 'LV_CIM10' FROM (SELECT DISTINCT diag FROM diag) d
UNION ALL SELECT CAST(id AS VARCHAR), concept_name, 'LV_MEASUREMENT' FROM dict_lab_concepts
UNION ALL SELECT unit_name, 'label_' || coalesce(unit_name, ''), 'LV_UNITS' FROM (SELECT DISTINCT unit_name FROM dict_lab_units) u
