-- Company name of each company code on journal lines, else 'Unknown'.
SELECT j.company_code, coalesce(c.company_name, 'Unknown') AS company_name
FROM (SELECT DISTINCT company_code FROM journal_lines WHERE company_code IS NOT NULL) j
LEFT JOIN companies c ON c.company_code = j.company_code
