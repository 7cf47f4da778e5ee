-- Debit and credit movements per account over clean lines, months 1-12.
WITH gl AS (
  SELECT company_code, report_year, account, CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND account IS NOT NULL
)
SELECT company_code, report_year, account, count(*) AS n_lines,
       sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS move_debit,
       -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS move_credit
FROM gl GROUP BY ALL
