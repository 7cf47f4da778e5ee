-- Carry-forward totals per partner type and company-year of the partner spine.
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
),
mv AS (
  SELECT partner_type, company_code, report_year, partner, sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS md,
         -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS mc
  FROM pl GROUP BY ALL
), r0 AS (
  SELECT s.partner_type, s.company_code, s.report_year, greatest(s.total, 0) AS open_debit, greatest(-s.total, 0) AS open_credit,
         coalesce(m.md, 0) AS move_debit, coalesce(m.mc, 0) AS move_credit
  FROM ps s LEFT JOIN mv m USING (partner_type, company_code, report_year, partner)
), r1 AS (SELECT *, open_debit + move_debit AS cum_debit, open_credit + move_credit AS cum_credit FROM r0),
r AS (SELECT *, greatest(cum_debit - cum_credit, 0) AS close_debit, greatest(cum_credit - cum_debit, 0) AS close_credit FROM r1)
SELECT partner_type, company_code, report_year, sum(open_debit) AS open_debit, sum(open_credit) AS open_credit, sum(move_debit) AS move_debit, sum(move_credit) AS move_credit, sum(cum_debit) AS cum_debit, sum(cum_credit) AS cum_credit, sum(close_debit) AS close_debit, sum(close_credit) AS close_credit FROM r GROUP BY ALL
