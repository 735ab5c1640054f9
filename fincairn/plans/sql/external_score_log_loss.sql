-- Log loss of one minus the third external score as the default probability.
SELECT avg(-(TARGET * ln(p) + (1 - TARGET) * ln(1 - p))) AS log_loss, CAST(count(*) AS BIGINT) AS "rows"
FROM (
  SELECT TARGET, least(greatest(1 - EXT_SOURCE_3, 1e-7), 1 - 1e-7) AS p
  FROM application_train WHERE TARGET IS NOT NULL AND EXT_SOURCE_3 IS NOT NULL
)
