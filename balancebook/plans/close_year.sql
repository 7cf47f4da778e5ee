-- The next year's openings by account and group account, with the net result on account 130000.
WITH l AS (
  SELECT company_code, report_year, account, group_account, group_account_name, CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year AND account IS NOT NULL
), o AS (
  SELECT company_code, report_year, account, group_account, max(group_account_name) AS gn,
         coalesce(sum(debit), 0) - abs(coalesce(sum(credit), 0)) AS b
  FROM opening_balances SEMI JOIN l USING (company_code, report_year) GROUP BY ALL
), u AS (
  SELECT company_code, report_year, account, group_account, gn, CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE b END AS b FROM o
  UNION ALL
  SELECT company_code, report_year, account, group_account, group_account_name, CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE amount END FROM l
  UNION ALL
  SELECT company_code, report_year, '130000', NULL, NULL, CASE WHEN left(account, 1) IN ('6', '7', '8') THEN amount ELSE 0 END FROM l
), n AS (
  SELECT company_code, report_year, account, arg_min_null(account_name, line_seq) AS account_name
  FROM opening_balances WHERE account IS NOT NULL GROUP BY ALL
), s AS (SELECT company_code, report_year, account, group_account, max(gn) AS group_account_name, sum(b) AS b FROM u GROUP BY ALL)
SELECT s.company_code, s.report_year + 1 AS report_year, s.account, s.group_account, s.group_account_name, n.account_name,
       greatest(b, 0) AS debit, greatest(-b, 0) AS credit
FROM s LEFT JOIN n USING (company_code, report_year, account)
