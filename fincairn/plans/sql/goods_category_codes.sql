-- 0-based codes of the goods category by first appearance in SK_ID_PREV order; missing is -1.
WITH firsts AS (
  SELECT NAME_GOODS_CATEGORY AS l, min(SK_ID_PREV) AS first
  FROM previous_application WHERE NAME_GOODS_CATEGORY IS NOT NULL GROUP BY 1
), codes AS (
  SELECT l, row_number() OVER (ORDER BY first) - 1 AS code FROM firsts
)
SELECT p.SK_ID_PREV, CAST(coalesce(c.code, -1) AS BIGINT) AS NAME_GOODS_CATEGORY_CODE
FROM previous_application p LEFT JOIN codes c ON c.l = p.NAME_GOODS_CATEGORY
