-- Class, prefix and both section rules of every account in lines or openings.
WITH a AS (
  SELECT account FROM journal_lines WHERE account IS NOT NULL
  UNION
  SELECT account FROM opening_balances WHERE account IS NOT NULL
)
SELECT account, left(account, 1) AS class, left(account, 2) AS prefix,
       CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 'gestion' ELSE 'bilan' END AS tb_section,
       CASE WHEN left(account, 1) IN ('1', '2', '3', '4', '5') THEN 'bilan'
            WHEN left(account, 1) IN ('6', '7', '8') THEN 'gestion' END AS ledger_section
FROM a
