-- Every line with its folder company and whether the company cell equals it.
SELECT line_seq, company_code, split_part(source_file, '/', 2) AS folder_company,
       coalesce(company_code = split_part(source_file, '/', 2), false) AS kept
FROM journal_lines
