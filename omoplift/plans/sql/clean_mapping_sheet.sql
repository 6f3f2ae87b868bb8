-- Mapping sheet cells trimmed of edge white space then edge double quotes; the target id typed.
SELECT trim(regexp_replace(source_concept, '^\s+|\s+$', '', 'g'), '"') AS source_concept,
       trim(regexp_replace(vocabulary_id, '^\s+|\s+$', '', 'g'), '"') AS vocabulary_id,
       CAST(trim(regexp_replace(target_concept_id, '^\s+|\s+$', '', 'g'), '"') AS BIGINT) AS target_concept_id,
       trim(regexp_replace(target_vocabulary_id, '^\s+|\s+$', '', 'g'), '"') AS target_vocabulary_id
FROM mapping_sheet
