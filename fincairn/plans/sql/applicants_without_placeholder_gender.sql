-- Applicants whose gender code is not exactly the placeholder; missing codes are kept.
SELECT SK_ID_CURR, CODE_GENDER FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
