-- In-hospital deaths (discharge mode 9) per month of visit end.
WITH b AS (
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
f AS (
    SELECT sej, um, rummodeentree, ummodehospitalisation,
           row_number() OVER (PARTITION BY sej ORDER BY rumdentree ASC NULLS LAST, um ASC NULLS LAST,
                              rummodeentree ASC NULLS LAST, ummodehospitalisation ASC NULLS LAST) AS rn
    FROM rum WHERE sej IS NOT NULL
), l AS (
    SELECT sej, rummodesortie,
           row_number() OVER (PARTITION BY sej ORDER BY rumdentree DESC NULLS FIRST,
                              rummodesortie ASC NULLS LAST) AS rn
    FROM rum WHERE sej IS NOT NULL
),
persons AS (
    SELECT idpat, row_number() OVER (ORDER BY idpat) AS person_id FROM (SELECT DISTINCT idpat FROM rum) t
),
v AS (
    SELECT row_number() OVER (ORDER BY b.idpat, b.sej) AS visit_occurrence_id, p.person_id,
           b.stay_start, b.stay_end, b.sej, f.rummodeentree AS mode_entree, l.rummodesortie AS mode_sortie
    FROM b
    LEFT JOIN f ON f.sej = b.sej AND f.rn = 1
    LEFT JOIN l ON l.sej = b.sej AND l.rn = 1
    LEFT JOIN persons p ON p.idpat = b.idpat
), visit AS (
    SELECT visit_occurrence_id, person_id, 9201 AS visit_concept_id, stay_start AS visit_start_date,
           CAST(NULL AS TIMESTAMP) AS visit_start_datetime, stay_end AS visit_end_date,
           CAST(NULL AS TIMESTAMP) AS visit_end_datetime, 32818 AS visit_type_concept_id,
           CAST(NULL AS BIGINT) AS provider_id, CAST(NULL AS BIGINT) AS care_site_id, sej AS visit_source_value,
           CAST(NULL AS BIGINT) AS visit_source_concept_id, CAST(NULL AS BIGINT) AS admitted_from_concept_id,
           mode_entree AS admitted_from_source_value, CAST(NULL AS BIGINT) AS discharged_to_concept_id,
           mode_sortie AS discharged_to_source_value,
           CASE WHEN person_id IS NULL THEN NULL
                ELSE lag(visit_occurrence_id) OVER (PARTITION BY person_id
                                                    ORDER BY stay_start ASC NULLS LAST, visit_occurrence_id) END
               AS preceding_visit_occurrence_id
    FROM v
)
SELECT CAST(date_trunc('month', visit_end_date) AS DATE) AS month, count(*) AS n_deaths,
       count(DISTINCT person_id) AS n_persons
FROM visit WHERE discharged_to_source_value = '9' GROUP BY 1
