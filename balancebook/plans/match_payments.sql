-- Debits and credits of each partner that settle each other: the overlaps of both sides' running sums.
WITH po AS (
  SELECT partner_type, company_code, report_year, CAST(partner AS VARCHAR) AS partner, partner_name,
         CAST(coalesce(total, 0) AS DECIMAL(18, 2)) AS total
  FROM partner_openings
), ps AS (
  SELECT partner_type, company_code, report_year, partner, sum(total) AS total
  FROM (SELECT DISTINCT * FROM po WHERE partner IS NOT NULL) GROUP BY ALL
), pl AS (
  SELECT partner_type, company_code, report_year, CAST(partner AS VARCHAR) AS partner, line_seq, posting_date,
         CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS amount
  FROM partner_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND partner IS NOT NULL
), items AS (
  SELECT * FROM pl WHERE amount <> 0
  UNION ALL
  SELECT partner_type, company_code, report_year, partner, NULL, NULL, total
  FROM ps SEMI JOIN pl USING (partner_type, company_code, report_year, partner) WHERE total <> 0
), placed AS (
  SELECT *, sum(abs(amount)) OVER (PARTITION BY partner_type, company_code, report_year, partner, amount > 0
                                   ORDER BY posting_date NULLS FIRST, line_seq ROWS UNBOUNDED PRECEDING) AS upto
  FROM items
)
SELECT d.partner_type, d.company_code, d.report_year, d.partner, d.line_seq AS debit_seq, c.line_seq AS credit_seq,
       least(d.upto, c.upto) - greatest(d.upto - d.amount, c.upto + c.amount) AS amount,
       CASE d.partner_type WHEN 'customer' THEN c.posting_date - d.posting_date ELSE d.posting_date - c.posting_date END AS days
FROM placed d JOIN placed c USING (partner_type, company_code, report_year, partner)
WHERE d.amount > 0 AND c.amount < 0 AND d.upto > c.upto + c.amount AND c.upto > d.upto - d.amount
