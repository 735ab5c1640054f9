-- Tie-aware AUC of minus the third external score: every positive/negative pair compared.
WITH r AS (
  SELECT -EXT_SOURCE_3 AS s, TARGET AS y FROM application_train WHERE TARGET IS NOT NULL AND EXT_SOURCE_3 IS NOT NULL
), pos AS (SELECT s FROM r WHERE y = 1), neg AS (SELECT s FROM r WHERE y <> 1),
pairs AS (
  SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins FROM pos p CROSS JOIN neg n
)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN CAST(wins AS DOUBLE) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       CAST((SELECT count(*) FROM pos) AS BIGINT) AS positives,
       CAST((SELECT count(*) FROM neg) AS BIGINT) AS negatives
FROM pairs
