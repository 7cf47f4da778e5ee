-- Documents whose debit and credit totals differ in whole units.
WITH d AS (
  SELECT company_code, report_year, document_no, trunc(coalesce(amount, 0)) AS amount
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year
)
SELECT company_code, report_year, document_no,
       sum(greatest(amount, 0)) AS total_debit, sum(greatest(-amount, 0)) AS total_credit, sum(amount) AS difference
FROM d GROUP BY ALL HAVING sum(amount) <> 0
