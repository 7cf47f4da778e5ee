-- Start row of each partner's block on the consolidated vendor and customer sheets.
WITH pl AS (
  SELECT partner_type, company_code, report_year, CAST(partner AS VARCHAR) AS partner, count(*) + count(DISTINCT month(posting_date)) + 3 AS n_rows
  FROM partner_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND make_date(report_year, 12, 31) AND partner IS NOT NULL
  GROUP BY ALL
)
SELECT partner_type, company_code, report_year, partner, CAST(n_rows AS INTEGER) AS n_rows,
       1 + coalesce(sum(n_rows + 7) OVER (PARTITION BY partner_type, company_code, report_year ORDER BY partner
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_row
FROM pl SEMI JOIN partner_openings USING (partner_type, company_code, report_year, partner)
