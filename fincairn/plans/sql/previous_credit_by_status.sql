-- Credit statistics of earlier applications over all, approved and refused rows.
SELECT SK_ID_CURR,
  CAST(max(AMT_CREDIT) AS DOUBLE) AS ALL_AMT_CREDIT_MAX,
  CAST(avg(AMT_CREDIT) AS DOUBLE) AS ALL_AMT_CREDIT_MEAN,
  CAST(coalesce(sum(CNT_PAYMENT), 0) AS DOUBLE) AS ALL_CNT_PAYMENT_SUM,
  CAST(max(AMT_CREDIT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS APPROVED_AMT_CREDIT_MAX,
  CAST(avg(AMT_CREDIT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS APPROVED_AMT_CREDIT_MEAN,
  CAST(CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0
       THEN coalesce(sum(CNT_PAYMENT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved'), 0) END AS DOUBLE) AS APPROVED_CNT_PAYMENT_SUM,
  CAST(max(AMT_CREDIT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS REFUSED_AMT_CREDIT_MAX,
  CAST(avg(AMT_CREDIT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS REFUSED_AMT_CREDIT_MEAN,
  CAST(CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0
       THEN coalesce(sum(CNT_PAYMENT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused'), 0) END AS DOUBLE) AS REFUSED_CNT_PAYMENT_SUM
FROM previous_application
GROUP BY SK_ID_CURR
