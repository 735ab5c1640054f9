-- The last tenth of labelled applicants by key, marked for validation.
WITH r AS (
  SELECT SK_ID_CURR, row_number() OVER (ORDER BY SK_ID_CURR) AS n, count(*) OVER () AS total
  FROM application_train WHERE TARGET IS NOT NULL
)
SELECT SK_ID_CURR, n > floor(0.9 * total) AS validation FROM r
