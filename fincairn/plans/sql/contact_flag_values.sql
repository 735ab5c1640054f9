-- Contact and ownership flags of each applicant as text; document flags are left out.
SELECT SK_ID_CURR, "column", "value"
FROM (
  SELECT SK_ID_CURR, CAST(COLUMNS(lambda c: contains(c, 'FLAG_') AND NOT contains(c, 'FLAG_DOC') AND NOT contains(c, '_FLAG_')) AS VARCHAR)
  FROM application_train
) UNPIVOT INCLUDE NULLS ("value" FOR "column" IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
