-- Purchase and sales journals of months 1-12: lines, a subtotal after each month, a total.
WITH l AS (
  SELECT company_code, report_year, CASE doc_type WHEN 'KR' THEN 'achats' ELSE 'ventes' END AS journal,
         month(posting_date) AS month, line_seq, posting_date, document_no, account, nullif(text, '') AS text,
         CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year AND doc_type IN ('KR', 'DR')
), r AS (
  SELECT company_code, report_year, journal, 0 AS last, month AS in_month, 0 AS tail, 'line' AS row_kind, month, line_seq, posting_date,
         document_no, account, text, CASE WHEN amount > 0 THEN amount ELSE 0 END AS debit, CASE WHEN amount <= 0 THEN -amount ELSE 0 END AS credit
  FROM l
  UNION ALL
  SELECT company_code, report_year, journal, 0, month, 1, 'subtotal', month, NULL, NULL, NULL, NULL, NULL,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END), -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END)
  FROM l GROUP BY company_code, report_year, journal, month
  UNION ALL
  SELECT company_code, report_year, journal, 1, 0, 0, 'total', NULL, NULL, NULL, NULL, NULL, NULL,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END), -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END)
  FROM l GROUP BY company_code, report_year, journal
)
SELECT company_code, report_year, journal,
       row_number() OVER (PARTITION BY company_code, report_year, journal
                          ORDER BY last, in_month, tail, posting_date, document_no NULLS FIRST, line_seq) AS row_no,
       row_kind, month, line_seq, posting_date, document_no, account, text, debit, credit
FROM r
