-- All seven vocabularies registered at once on a fresh target: metadata concepts two ids apart.
SELECT vocabulary_id, 'Local vocabulary : ' || suffix AS vocabulary_name, 'Local vocabulary' AS vocabulary_reference,
       'v1' AS vocabulary_version, 1999999999 + 2 * position AS vocabulary_concept_id
FROM (VALUES (1, 'LV_GENDER', 'gender'), (2, 'LV_VISIT_FROM', 'visit from'), (3, 'LV_VISIT_TO', 'visit to'),
             (4, 'LV_DIAGNOSTIC_TYPE', 'diagnostic type'), (5, 'LV_CIM10', 'cim10'), (6, 'LV_MEASUREMENT', 'measurement'),
             (7, 'LV_UNITS', 'units')) AS d(position, vocabulary_id, suffix)
