-- Clean vendor and customer lines, months 1-12, cents kept.
SELECT partner_type, company_code, report_year, line_seq, CAST(partner AS VARCHAR) AS partner, partner_name, account,
       posting_date, document_no, CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS amount,
       nullif(text, '') AS text, nullif(reference, '') AS reference, offset_account_name
FROM partner_lines
WHERE company_code = split_part(source_file, '/', 2)
  AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
  AND partner IS NOT NULL
