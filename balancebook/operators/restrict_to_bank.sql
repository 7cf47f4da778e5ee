-- Clean lines and opening rows on bank accounts.
WITH bank AS (
  SELECT DISTINCT regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account FROM bank_codes
),
gl AS (
  SELECT company_code, report_year, line_seq, account, group_account, posting_date, document_no,
         CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount,
         nullif(text, '') AS text, nullif(reference, '') AS reference, offset_account
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND account IS NOT NULL
),
op AS (
  SELECT company_code, report_year, line_seq, group_account, group_account_name,
         coalesce(account, 'OHADA VIDES') AS account, account_name,
         coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
  FROM opening_balances
)
SELECT 'line' AS source, line_seq AS id, company_code, report_year, CAST(NULL AS INTEGER) AS opening_seq, account
FROM gl WHERE account IN (SELECT account FROM bank)
UNION ALL
SELECT 'opening', NULL, company_code, report_year, line_seq, account FROM op WHERE account IN (SELECT account FROM bank)
