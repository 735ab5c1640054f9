-- Exact interpolated median income per organisation type over both application splits.
SELECT ORGANIZATION_TYPE, CAST(count(*) AS BIGINT) AS applicants, CAST(median(AMT_INCOME_TOTAL) AS DOUBLE) AS median_income
FROM (
  SELECT ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_train
  UNION ALL
  SELECT ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_test
)
WHERE ORGANIZATION_TYPE IS NOT NULL
GROUP BY ORGANIZATION_TYPE
