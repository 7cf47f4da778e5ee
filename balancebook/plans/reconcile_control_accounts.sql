-- Control accounts month by month: general journal against vendor and customer ledgers, cents kept.
WITH pl AS (
  SELECT company_code, report_year, account, month(posting_date) AS month, coalesce(amount, 0) AS p, NULL AS g
  FROM partner_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year
    AND partner IS NOT NULL AND account IS NOT NULL
), u AS (
  SELECT * FROM pl
  UNION ALL
  SELECT company_code, report_year, account, month(posting_date), NULL, coalesce(amount, 0)
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year AND account IN (SELECT account FROM pl)
), s AS (
  SELECT company_code, report_year, account, month,
         coalesce(sum(g) FILTER (g > 0), 0) AS general_debit, -coalesce(sum(g) FILTER (g <= 0), 0) AS general_credit,
         coalesce(sum(p) FILTER (p > 0), 0) AS partner_debit, -coalesce(sum(p) FILTER (p <= 0), 0) AS partner_credit
  FROM u GROUP BY ALL
)
SELECT *, (general_debit - general_credit) - (partner_debit - partner_credit) AS difference FROM s
