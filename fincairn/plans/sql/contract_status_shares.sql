-- Share of each applicant's earlier applications at each contract status (plus missing).
WITH levels AS (
  SELECT DISTINCT NAME_CONTRACT_STATUS AS l FROM previous_application WHERE NAME_CONTRACT_STATUS IS NOT NULL
), keys AS (
  SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY SK_ID_CURR
), counts AS (
  SELECT SK_ID_CURR, NAME_CONTRACT_STATUS AS l, count(*) AS m FROM previous_application GROUP BY 1, 2
)
SELECT k.SK_ID_CURR, 'NAME_CONTRACT_STATUS_' || lv.l || '_MEAN' AS feature, CAST(coalesce(c.m, 0) AS DOUBLE) / k.n AS value
FROM keys k CROSS JOIN levels lv
LEFT JOIN counts c ON c.SK_ID_CURR = k.SK_ID_CURR AND c.l = lv.l
UNION ALL
SELECT k.SK_ID_CURR, 'NAME_CONTRACT_STATUS_nan_MEAN', CAST(coalesce(c.m, 0) AS DOUBLE) / k.n
FROM keys k LEFT JOIN counts c ON c.SK_ID_CURR = k.SK_ID_CURR AND c.l IS NULL
