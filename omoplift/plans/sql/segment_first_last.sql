-- First and last unit segment per stay id with fixed tie-breaks.
WITH f AS (
    SELECT sej, um, rummodeentree, ummodehospitalisation,
           row_number() OVER (PARTITION BY sej ORDER BY rumdentree ASC NULLS LAST, um ASC NULLS LAST,
                              rummodeentree ASC NULLS LAST, ummodehospitalisation ASC NULLS LAST) AS rn
    FROM rum
), l AS (
    SELECT sej, rummodesortie,
           row_number() OVER (PARTITION BY sej ORDER BY rumdentree DESC NULLS FIRST,
                              rummodesortie ASC NULLS LAST) AS rn
    FROM rum
)
SELECT f.sej, f.um AS first_um, f.rummodeentree AS first_mode_entree,
       f.ummodehospitalisation AS first_mode_hospitalisation, l.rummodesortie AS last_mode_sortie
FROM f JOIN l ON f.sej IS NOT DISTINCT FROM l.sej
WHERE f.rn = 1 AND l.rn = 1
