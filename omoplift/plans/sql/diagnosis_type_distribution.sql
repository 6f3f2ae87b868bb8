-- Diagnosis rows and stays per recorded type, flagging the four accepted types.
SELECT rsstypediagnostic, count(*) AS n_rows, count(DISTINCT sej) AS n_stays,
       coalesce(rsstypediagnostic IN ('DP', 'DR', 'DAS', 'DAD'), false) AS accepted
FROM diag
GROUP BY rsstypediagnostic
