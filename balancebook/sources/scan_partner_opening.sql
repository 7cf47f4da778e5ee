-- Partner opening rows, repeats kept, null total as 0.
SELECT partner_type, company_code, report_year, CAST(partner AS VARCHAR) AS partner, partner_name,
       CAST(coalesce(total, 0) AS DECIMAL(18, 2)) AS total
FROM partner_openings
