-- Debit and credit magnitudes of each clean line (whole units).
WITH gl AS (
  SELECT line_seq, CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND account IS NOT NULL
)
SELECT line_seq, amount, CASE WHEN amount > 0 THEN amount ELSE 0 END AS debit,
       CASE WHEN amount <= 0 THEN -amount ELSE 0 END AS credit
FROM gl
