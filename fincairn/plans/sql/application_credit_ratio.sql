-- Application-to-credit ratio with IEEE results at zero (0/0 and NULL operands give NULL).
SELECT SK_ID_PREV,
  CASE WHEN AMT_CREDIT = 0 THEN
         CASE WHEN AMT_APPLICATION > 0 THEN CAST('inf' AS DOUBLE)
              WHEN AMT_APPLICATION < 0 THEN CAST('-inf' AS DOUBLE) END
       ELSE AMT_APPLICATION / AMT_CREDIT END AS APP_CREDIT_PERC
FROM previous_application
