-- Opening per statutory account: sum(debit), |sum(credit)|, zero for classes 6-8.
WITH op AS (
  SELECT company_code, report_year, line_seq, coalesce(account, 'OHADA VIDES') AS account, account_name,
         coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
  FROM opening_balances
), g AS (
  SELECT company_code, report_year, account, arg_min_null(account_name, line_seq) AS name,
         CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE sum(debit) END AS open_debit,
         CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE abs(sum(credit)) END AS open_credit
  FROM op WHERE account <> 'OHADA VIDES'
  GROUP BY company_code, report_year, account
)
SELECT *, open_debit - open_credit AS open_balance FROM g
