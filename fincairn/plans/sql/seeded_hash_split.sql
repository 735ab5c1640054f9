-- Seeded 75/25 split of labelled applicants by the MD5 of 'seed:key'.
SELECT SK_ID_CURR,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 25
       THEN 'test' ELSE 'train' END AS split
FROM application_train WHERE TARGET IS NOT NULL
