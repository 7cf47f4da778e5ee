-- Lines dated within months 1-12 of their folder year.
SELECT line_seq, company_code, report_year, posting_date
FROM journal_lines
WHERE posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
