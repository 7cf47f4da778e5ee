-- Journal lines of the year that no general report shows, with the first reason that excludes them.
WITH acc AS (
  SELECT DISTINCT company_code, report_year, account FROM opening_balances WHERE account IS NOT NULL AND account <> 'OHADA VIDES'
), j AS (
  SELECT l.line_seq, l.company_code, l.report_year, l.account,
         CASE WHEN l.company_code IS DISTINCT FROM split_part(l.source_file, '/', 2) THEN 'misfiled'
              WHEN l.account IS NULL THEN 'no_account'
              WHEN a.account IS NULL THEN 'not_in_opening' END AS reason,
         CAST(trunc(coalesce(l.amount, 0)) AS DECIMAL(18, 2)) AS amount
  FROM journal_lines l
  LEFT JOIN acc a ON a.company_code = l.company_code AND a.report_year = l.report_year AND a.account = l.account
  WHERE year(l.posting_date) = l.report_year
)
SELECT * FROM j WHERE reason IS NOT NULL
