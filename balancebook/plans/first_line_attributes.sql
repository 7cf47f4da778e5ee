-- Header values of each document from its first line, nulls kept.
WITH vl AS (
  SELECT company_code, report_year, document_no, line_seq, posting_date, company_name, group_account, group_account_name, account,
         nullif(text, '') AS text, nullif(reference, '') AS reference,
         CASE WHEN doc_type_name = '#N/A' THEN '' ELSE doc_type_name END AS doc_type_name,
         CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year
), hd AS (
  SELECT company_code, report_year, document_no,
         arg_min_null(posting_date, (posting_date, line_seq)) AS header_date,
         arg_min_null(reference, (posting_date, line_seq)) AS header_reference,
         arg_min_null(doc_type_name, (posting_date, line_seq)) AS journal_name,
         arg_min_null(company_name, (posting_date, line_seq)) AS company_name,
         arg_min_null(group_account, (posting_date, line_seq)) AS group_account,
         count(*) AS n_lines,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS debit, -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS credit
  FROM vl GROUP BY company_code, report_year, document_no
)
SELECT company_code, report_year, document_no, company_name, header_date AS posting_date, header_reference AS reference, journal_name AS doc_type_name, group_account FROM hd
