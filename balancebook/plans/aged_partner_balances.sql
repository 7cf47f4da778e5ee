-- Balances of partners at year end by the age of the charges that payments have not reached.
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
  SELECT s.partner_type, s.company_code, s.report_year, s.partner, greatest(s.total, 0) AS open_debit, greatest(-s.total, 0) AS open_credit,
         coalesce(m.md, 0) AS move_debit, coalesce(m.mc, 0) AS move_credit
  FROM ps s LEFT JOIN mv m USING (partner_type, company_code, report_year, partner)
), r1 AS (SELECT *, open_debit + move_debit AS cum_debit, open_credit + move_credit AS cum_credit FROM r0),
r AS (SELECT *, greatest(cum_debit - cum_credit, 0) AS close_debit, greatest(cum_credit - cum_debit, 0) AS close_credit FROM r1), owing AS (
  SELECT partner_type, company_code, report_year, partner, CASE partner_type WHEN 'customer' THEN close_debit ELSE close_credit END AS owed
  FROM r
), charges AS (
  SELECT partner_type, company_code, report_year, partner, abs(amount) AS charge, make_date(report_year, 12, 31) - posting_date AS days,
         sum(abs(amount)) OVER (PARTITION BY partner_type, company_code, report_year, partner
                                ORDER BY posting_date DESC, line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
  FROM pl WHERE CASE partner_type WHEN 'customer' THEN amount > 0 ELSE amount < 0 END
), covered AS (
  SELECT o.*, c.days, greatest(least(c.charge, o.owed - (c.upto - c.charge)), 0) AS part
  FROM owing o LEFT JOIN charges c USING (partner_type, company_code, report_year, partner) WHERE o.owed > 0
)
SELECT partner_type, company_code, report_year, partner, owed,
       coalesce(sum(part) FILTER (days <= 30), 0) AS days_0_30, coalesce(sum(part) FILTER (days BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(part) FILTER (days BETWEEN 61 AND 90), 0) AS days_61_90, coalesce(sum(part) FILTER (days > 90), 0) AS over_90,
       owed - coalesce(sum(part) FILTER (days IS NOT NULL), 0) AS from_opening
FROM covered GROUP BY partner_type, company_code, report_year, partner, owed
