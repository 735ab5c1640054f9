-- Bias-corrected excess kurtosis across the twenty document flags of each applicant.
WITH v AS (
  SELECT SK_ID_CURR, CAST(x AS DOUBLE) AS x
  FROM (UNPIVOT (SELECT SK_ID_CURR, COLUMNS('FLAG_DOCUMENT_.*') FROM application_train) ON COLUMNS('FLAG_DOCUMENT_.*') INTO NAME f VALUE x)
), m AS (
  SELECT SK_ID_CURR, count(x) AS n, avg(x) AS mu FROM v GROUP BY 1
), s AS (
  SELECT v.SK_ID_CURR, m.n, sum((x - mu) * (x - mu)) AS s2, sum(power(x - mu, 4)) AS s4
  FROM v JOIN m USING (SK_ID_CURR) GROUP BY 1, 2
)
SELECT a.SK_ID_CURR,
  CASE WHEN s.n IS NULL OR s.n < 4 THEN NULL WHEN s.s2 = 0 THEN 0.0
       ELSE s.n * (s.n + 1) * (s.n - 1) * s.s4 / ((s.n - 2) * (s.n - 3) * s.s2 * s.s2) - 3 * (s.n - 1) * (s.n - 1) / ((s.n - 2) * (s.n - 3)) END AS DOC_IND_KURT
FROM application_train a LEFT JOIN s USING (SK_ID_CURR)
