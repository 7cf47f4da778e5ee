-- Distinct bank codes with surrounding white space removed, blank lines dropped.
SELECT DISTINCT regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account
FROM bank_codes
WHERE regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''
