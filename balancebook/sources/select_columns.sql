-- Journal lines reduced to the 17 declared extract columns, keyed by line_seq, year and file.
SELECT line_seq, report_year, source_file, company_code, company_name, fiscal_year, group_account, group_account_name,
       account, posting_date, document_no, amount, text, reference, doc_type, offset_account, doc_type_name,
       entry_date, entry_time, user_id
FROM journal_lines
