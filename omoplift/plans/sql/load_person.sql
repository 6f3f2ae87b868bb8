-- Person rows of a full load on a fresh target: one per unit-segment patient, ids by idpat.
WITH seg AS (
    SELECT idpat, rumsexe,
           least(rumdentree, rumdsortie) AS d
    FROM rum
), first_seg AS (
    SELECT idpat, rumsexe FROM (
        SELECT idpat, rumsexe,
               row_number() OVER (PARTITION BY idpat ORDER BY d ASC NULLS LAST, rumsexe ASC NULLS LAST) AS rn
        FROM seg) t
    WHERE rn = 1
), patients AS (
    SELECT f.idpat,
           CASE f.rumsexe WHEN 1 THEN 'GENDER:M' WHEN 2 THEN 'GENDER:F' WHEN 3 THEN 'GENDER:I' END AS sexe,
           (SELECT min(ddn) FROM rss r WHERE r.idpat = f.idpat) AS ddn
    FROM first_seg f
), sheet AS (
    SELECT trim(regexp_replace(source_concept, '^\s+|\s+$', '', 'g'), '"') AS code,
           trim(regexp_replace(vocabulary_id, '^\s+|\s+$', '', 'g'), '"') AS vocab,
           CAST(trim(regexp_replace(target_concept_id, '^\s+|\s+$', '', 'g'), '"') AS BIGINT) AS target
    FROM mapping_sheet
), gender_local AS (
    -- On a fresh target the three codes follow the gender descriptor: ids 2000000003 upwards by code.
    SELECT code, 2000000002 + row_number() OVER (ORDER BY code) AS local_id
    FROM (VALUES ('GENDER:M'), ('GENDER:F'), ('GENDER:I')) AS t(code)
), gender AS (
    SELECT DISTINCT g.code, g.local_id, s.target
    FROM gender_local g
    JOIN sheet s ON s.vocab = 'LV_GENDER' AND s.code = g.code
    JOIN vocab_concept c ON c.concept_id = s.target AND c.standard_concept = 'S' AND c.domain_id = 'Gender'
), person AS (
    SELECT row_number() OVER (ORDER BY p.idpat) AS person_id, coalesce(g.target, 0) AS gender_concept_id,
           CAST(year(p.ddn) AS INTEGER) AS year_of_birth, CAST(month(p.ddn) AS INTEGER) AS month_of_birth,
           CAST(day(p.ddn) AS INTEGER) AS day_of_birth, CAST(p.ddn AS TIMESTAMP) AS birth_datetime,
           0 AS race_concept_id, 0 AS ethnicity_concept_id, CAST(NULL AS BIGINT) AS location_id,
           CAST(NULL AS BIGINT) AS provider_id, CAST(NULL AS BIGINT) AS care_site_id,
           p.idpat AS person_source_value, g.code AS gender_source_value, g.local_id AS gender_source_concept_id,
           CAST(NULL AS VARCHAR) AS race_source_value, CAST(NULL AS BIGINT) AS race_source_concept_id,
           CAST(NULL AS VARCHAR) AS ethnicity_source_value, CAST(NULL AS BIGINT) AS ethnicity_source_concept_id
    FROM patients p LEFT JOIN gender g ON g.code = p.sexe
)
SELECT * FROM person
