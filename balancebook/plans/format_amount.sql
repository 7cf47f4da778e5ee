-- Printed debit and credit cells of every general-ledger row.
SELECT company_code, report_year, account, row_no, CASE WHEN debit IS NULL THEN NULL ELSE replace(format('{:,}', CAST(trunc(abs(debit)) AS BIGINT)), ',', ' ') END AS debit_text, CASE WHEN credit IS NULL THEN NULL ELSE replace(format('{:,}', CAST(trunc(abs(credit)) AS BIGINT)), ',', ' ') END AS credit_text
FROM (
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
),
lines AS (
  SELECT g.*, s.name, s.open_debit - s.open_credit AS opening, d.counter_account
  FROM gl g JOIN spine s USING (company_code, report_year, account)
  LEFT JOIN dk d ON d.company_code = g.company_code AND d.report_year = g.report_year AND d.group_account = g.offset_account
), ordered AS (
  SELECT *, month(posting_date) AS m,
         row_number() OVER w AS pos,
         opening + sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
  FROM lines
  WINDOW w AS (PARTITION BY company_code, report_year, account ORDER BY posting_date, line_seq)
), months AS (
  SELECT company_code, report_year, account, m, count(*) AS n,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS d, -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS c,
         sum(amount) AS net
  FROM ordered GROUP BY ALL
), months2 AS (
  SELECT *, row_number() OVER w AS mi, sum(n) OVER (w ROWS UNBOUNDED PRECEDING) AS cum_n,
         sum(net) OVER (w ROWS UNBOUNDED PRECEDING) AS cum_net
  FROM months WINDOW w AS (PARTITION BY company_code, report_year, account ORDER BY m)
), blocks AS (
  SELECT s.company_code, s.report_year, s.account, s.open_debit - s.open_credit AS opening,
         coalesce(t.n, 0) AS n, coalesce(t.nm, 0) AS nm, coalesce(t.d, 0) AS d, coalesce(t.c, 0) AS c,
         s.open_debit - s.open_credit + coalesce(t.net, 0) AS final
  FROM spine s LEFT JOIN (SELECT company_code, report_year, account, sum(n) AS n, count(*) AS nm, sum(d) AS d, sum(c) AS c, sum(net) AS net
                          FROM months GROUP BY ALL) t USING (company_code, report_year, account)
)
SELECT o.company_code, o.report_year, o.account, CAST(o.pos + m2.mi AS INTEGER) AS row_no, 'line' AS row_kind, o.line_seq,
       o.posting_date, CAST(NULL AS INTEGER) AS month, o.document_no, coalesce(o.text, o.reference, o.name) AS label,
       o.counter_account, CASE WHEN o.amount > 0 THEN o.amount ELSE 0 END AS debit,
       CASE WHEN o.amount <= 0 THEN -o.amount ELSE 0 END AS credit, o.balance
FROM ordered o JOIN months2 m2 USING (company_code, report_year, account, m)
UNION ALL
SELECT m2.company_code, m2.report_year, m2.account, CAST(1 + m2.cum_n + m2.mi AS INTEGER), 'subtotal', NULL, NULL, m2.m, NULL, NULL, NULL,
       m2.d, m2.c, s.open_debit - s.open_credit + m2.cum_net
FROM months2 m2 JOIN spine s USING (company_code, report_year, account)
UNION ALL
SELECT company_code, report_year, account, 1, 'opening', NULL, make_date(report_year, 1, 1), NULL, NULL, NULL, NULL, NULL, NULL, opening FROM blocks
UNION ALL
SELECT company_code, report_year, account, CAST(2 + n + nm AS INTEGER), 'total', NULL, NULL, NULL, NULL, NULL, NULL, d, c, final FROM blocks
UNION ALL
SELECT company_code, report_year, account, CAST(3 + n + nm AS INTEGER), 'closing', NULL, last_day(make_date(report_year, 12, 1)), NULL, NULL, NULL, NULL, NULL, NULL, final FROM blocks
) g
