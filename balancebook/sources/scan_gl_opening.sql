-- Opening rows with null sides as 0 and a null account as the unmapped bucket.
SELECT company_code, report_year, line_seq, group_account, group_account_name,
       coalesce(account, 'OHADA VIDES') AS account, account_name,
       CAST(coalesce(debit, 0) AS DECIMAL(18, 2)) AS debit, CAST(coalesce(credit, 0) AS DECIMAL(18, 2)) AS credit
FROM opening_balances
