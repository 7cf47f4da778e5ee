-- Partner opening totals as debit or credit magnitudes, repeats kept.
WITH po AS (
  SELECT partner_type, company_code, report_year, CAST(partner AS VARCHAR) AS partner,
         CAST(coalesce(total, 0) AS DECIMAL(18, 2)) AS total
  FROM partner_openings
)
SELECT partner_type, company_code, report_year, partner, total,
       CASE WHEN total > 0 THEN total ELSE 0 END AS debit, CASE WHEN total <= 0 THEN -total ELSE 0 END AS credit
FROM po
