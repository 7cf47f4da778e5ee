-- Text forms of the dates of each clean line.
SELECT line_seq, strftime(posting_date, '%d/%m/%Y') AS date_text, strftime(posting_date, '%Y-%m') AS month_key,
       strftime(posting_date, '%m/%Y') AS period, strftime(entry_date, '%Y-%m-%d') AS entry_date_text, entry_time
FROM journal_lines
WHERE company_code = split_part(source_file, '/', 2)
  AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
  AND account IS NOT NULL
