-- Lines of every document: own company folder, dated in the folder year, null accounts kept.
SELECT line_seq, company_code, report_year, document_no, account, amount
FROM journal_lines
WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year
