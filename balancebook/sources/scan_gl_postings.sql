-- Clean general journal lines, months 1-12: own company folder, dated in the folder year, account set.
SELECT company_code, report_year, line_seq, account, group_account, posting_date, document_no,
       CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount,
       nullif(text, '') AS text, nullif(reference, '') AS reference, doc_type,
       CASE WHEN doc_type_name = '#N/A' THEN '' ELSE doc_type_name END AS doc_type_name, offset_account
FROM journal_lines
WHERE company_code = split_part(source_file, '/', 2)
  AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
  AND account IS NOT NULL
