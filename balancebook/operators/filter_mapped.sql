-- Lines whose account is set and is not the unmapped bucket.
SELECT line_seq, company_code, report_year, account, amount
FROM journal_lines
WHERE account IS NOT NULL AND account <> 'OHADA VIDES'
