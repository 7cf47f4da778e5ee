-- Counterparty of each clean line via the first opening row of its offset group account.
WITH gl AS (
  SELECT company_code, report_year, line_seq, account, group_account, posting_date, document_no,
         CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount,
         nullif(text, '') AS text, nullif(reference, '') AS reference, offset_account
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND account IS NOT NULL
),
op AS (
  SELECT company_code, report_year, line_seq, group_account, group_account_name,
         coalesce(account, 'OHADA VIDES') AS account, account_name,
         coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
  FROM opening_balances
),
oba AS (
  SELECT company_code, report_year, account, arg_min_null(account_name, line_seq) AS name,
         CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE sum(debit) END AS open_debit,
         CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE abs(sum(credit)) END AS open_credit
  FROM op WHERE account <> 'OHADA VIDES'
  GROUP BY company_code, report_year, account
),
ak AS (SELECT DISTINCT company_code, report_year FROM gl),
mv AS (
  SELECT company_code, report_year, account, count(*) AS n_lines,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS move_debit,
         -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS move_credit
  FROM gl GROUP BY ALL
),
spine AS (
  SELECT o.* FROM oba o WHERE EXISTS (SELECT 1 FROM ak WHERE ak.company_code = o.company_code AND ak.report_year = o.report_year)
), cb0 AS (
  SELECT s.company_code, s.report_year, s.account, s.name, s.open_debit, s.open_credit,
         coalesce(m.move_debit, 0) AS move_debit, coalesce(m.move_credit, 0) AS move_credit
  FROM spine s LEFT JOIN mv m USING (company_code, report_year, account)
), cb1 AS (
  SELECT *, open_debit + move_debit AS cum_debit, open_credit + move_credit AS cum_credit FROM cb0
), cb AS (
  SELECT *, greatest(cum_debit - cum_credit, 0) AS close_debit, greatest(cum_credit - cum_debit, 0) AS close_credit FROM cb1
),
dk AS (
  SELECT company_code, report_year, group_account, arg_min_null(account, line_seq) AS counter_account,
         arg_min_null(group_account_name, line_seq) AS counter_group_name, arg_min_null(account_name, line_seq) AS counter_account_name
  FROM op WHERE group_account IS NOT NULL GROUP BY ALL
)
SELECT g.line_seq, g.offset_account, d.counter_group_name, d.counter_account, d.counter_account_name
FROM gl g LEFT JOIN dk d ON d.company_code = g.company_code AND d.report_year = g.report_year AND d.group_account = g.offset_account
