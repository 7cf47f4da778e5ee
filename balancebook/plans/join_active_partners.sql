-- Spine partners with lines in months 1-12, with their line counts.
WITH po AS (
  SELECT partner_type, company_code, report_year, CAST(partner AS VARCHAR) AS partner, partner_name,
         CAST(coalesce(total, 0) AS DECIMAL(18, 2)) AS total
  FROM partner_openings
), ps AS (
  SELECT partner_type, company_code, report_year, partner, min(partner_name) AS name, sum(total) AS total
  FROM (SELECT DISTINCT * FROM po WHERE partner IS NOT NULL) GROUP BY ALL
), pl AS (
  SELECT partner_type, company_code, report_year, line_seq, CAST(partner AS VARCHAR) AS partner, posting_date, document_no,
         CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS amount, nullif(text, '') AS text, nullif(reference, '') AS reference
  FROM partner_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND partner IS NOT NULL
)
SELECT s.partner_type, s.company_code, s.report_year, s.partner, count(*) AS n_lines
FROM ps s JOIN pl l USING (partner_type, company_code, report_year, partner) GROUP BY ALL
