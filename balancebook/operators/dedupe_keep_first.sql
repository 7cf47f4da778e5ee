-- First opening row per (company, year, group account), null group account as one group.
WITH op AS (
  SELECT company_code, report_year, line_seq, group_account, group_account_name,
         coalesce(account, 'OHADA VIDES') AS account, account_name
  FROM opening_balances
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_code, report_year, group_account ORDER BY line_seq) AS rn FROM op
)
SELECT company_code, report_year, group_account, line_seq, group_account_name, account, account_name
FROM ranked WHERE rn = 1
