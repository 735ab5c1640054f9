-- Gap-free 0-based index of earlier applications by SK_ID_PREV.
SELECT SK_ID_PREV, SK_ID_CURR, CAST(row_number() OVER (ORDER BY SK_ID_PREV) - 1 AS BIGINT) AS idx
FROM previous_application
