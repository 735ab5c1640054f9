-- Rows and failing rows of the raw credit tables, per table and check.
WITH applicants AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
loans AS (
  SELECT 'pos_cash_balance' AS t, SK_ID_PREV, SK_ID_CURR FROM pos_cash_balance
  UNION ALL SELECT 'installments_payments', SK_ID_PREV, SK_ID_CURR FROM installments_payments
  UNION ALL SELECT 'credit_card_balance', SK_ID_PREV, SK_ID_CURR FROM credit_card_balance
),
owned AS (
  SELECT * FROM loans
  UNION ALL SELECT 'bureau', NULL, SK_ID_CURR FROM bureau
  UNION ALL SELECT 'previous_application', NULL, SK_ID_CURR FROM previous_application
),
sizes AS (
  SELECT 'application_train' AS t, (SELECT count(*) FROM application_train) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS d
  UNION ALL SELECT 'application_test', (SELECT count(*) FROM application_test), (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test))
  UNION ALL SELECT 'bureau', (SELECT count(*) FROM bureau), (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau))
  UNION ALL SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance))
  UNION ALL SELECT 'previous_application', (SELECT count(*) FROM previous_application), (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application))
  UNION ALL SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance))
  UNION ALL SELECT 'installments_payments', (SELECT count(*) FROM installments_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments))
  UNION ALL SELECT 'credit_card_balance', (SELECT count(*) FROM credit_card_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance))
),
faults AS (
  SELECT t, 'repeat' AS "check", n - d AS failing FROM sizes
  UNION ALL SELECT t, 'no_applicant', count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applicants)) FROM owned GROUP BY t
  UNION ALL SELECT 'bureau_balance', 'no_parent', count(*) FILTER (WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau)) FROM bureau_balance
  UNION ALL SELECT t, 'no_parent', count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) FROM loans GROUP BY t
  UNION ALL SELECT l.t, 'other_owner', count(*) FILTER (WHERE p.SK_ID_CURR <> l.SK_ID_CURR)
    FROM loans l LEFT JOIN previous_application p USING (SK_ID_PREV) GROUP BY l.t
)
SELECT f.t AS "table", f."check", s.n AS "rows", f.failing FROM faults f JOIN sizes s ON s.t = f.t
