-- Distinct accounts, account pairs and partner entries of the opening files.
WITH op AS (
  SELECT company_code, report_year, group_account, coalesce(account, 'OHADA VIDES') AS account FROM opening_balances
), po AS (
  SELECT partner_type, company_code, report_year, CAST(partner AS VARCHAR) AS partner, partner_name,
         CAST(coalesce(total, 0) AS DECIMAL(18, 2)) AS total
  FROM partner_openings
)
SELECT DISTINCT 'account' AS kind, company_code, report_year, CAST(NULL AS VARCHAR) AS partner_type, account AS code,
       CAST(NULL AS VARCHAR) AS code2, CAST(NULL AS DECIMAL(18, 2)) AS total FROM op
UNION ALL
SELECT DISTINCT 'pair', company_code, report_year, NULL, account, group_account, NULL FROM op
UNION ALL
SELECT DISTINCT 'partner', company_code, report_year, partner_type, partner, partner_name, total FROM po
