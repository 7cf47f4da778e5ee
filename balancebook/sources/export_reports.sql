-- Manifest of an export of every report: row count per report and company-year with rows.
SELECT 'general_ledger' AS report, company_code, report_year, count(*) AS row_count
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
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'bank_ledger' AS report, company_code, report_year, count(*) AS row_count
FROM (
WITH bank AS (
  SELECT DISTINCT regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account FROM bank_codes
),
gl AS (
  SELECT company_code, report_year, line_seq, account, group_account, posting_date, document_no,
         CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount,
         nullif(text, '') AS text, nullif(reference, '') AS reference, offset_account
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND account IS NOT NULL
    AND account IN (SELECT account FROM bank)
),
op AS (
  SELECT company_code, report_year, line_seq, group_account, group_account_name,
         coalesce(account, 'OHADA VIDES') AS account, account_name,
         coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
  FROM opening_balances
  WHERE coalesce(account, 'OHADA VIDES') IN (SELECT account FROM bank)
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
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'vendor_ledger' AS report, company_code, report_year, count(*) AS row_count
FROM (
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
lines AS (
  SELECT l.*, s.total AS opening FROM pl l JOIN ps s USING (partner_type, company_code, report_year, partner)
  WHERE l.partner_type = 'vendor'
), ordered AS (
  SELECT *, month(posting_date) AS m, row_number() OVER w AS pos, opening + sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
  FROM lines WINDOW w AS (PARTITION BY company_code, report_year, partner ORDER BY posting_date, line_seq)
), months AS (
  SELECT company_code, report_year, partner, opening, m, count(*) AS n,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS d, -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS c,
         sum(amount) AS net
  FROM ordered GROUP BY ALL
), months2 AS (
  SELECT *, row_number() OVER w AS mi, sum(n) OVER (w ROWS UNBOUNDED PRECEDING) AS cum_n, sum(net) OVER (w ROWS UNBOUNDED PRECEDING) AS cum_net
  FROM months WINDOW w AS (PARTITION BY company_code, report_year, partner ORDER BY m)
), blocks AS (
  SELECT company_code, report_year, partner, opening, sum(n) AS n, count(*) AS nm, sum(d) AS d, sum(c) AS c, opening + sum(net) AS final
  FROM months GROUP BY company_code, report_year, partner, opening
)
SELECT o.company_code, o.report_year, o.partner, CAST(o.pos + m2.mi AS INTEGER) AS row_no, 'line' AS row_kind, o.line_seq,
       o.posting_date, CAST(NULL AS INTEGER) AS month, o.document_no, coalesce(o.text, o.reference, '') AS label,
       CASE WHEN o.amount > 0 THEN o.amount ELSE 0 END AS debit, CASE WHEN o.amount <= 0 THEN -o.amount ELSE 0 END AS credit, o.balance
FROM ordered o JOIN months2 m2 USING (company_code, report_year, partner, m)
UNION ALL
SELECT company_code, report_year, partner, CAST(1 + cum_n + mi AS INTEGER), 'subtotal', NULL, NULL, m, NULL, NULL, d, c, opening + cum_net FROM months2
UNION ALL
SELECT company_code, report_year, partner, 1, 'opening', NULL, make_date(report_year, 1, 1), NULL, NULL, NULL, NULL, NULL, opening FROM blocks
UNION ALL
SELECT company_code, report_year, partner, CAST(2 + n + nm AS INTEGER), 'total', NULL, NULL, NULL, NULL, NULL, d, c, final FROM blocks
UNION ALL
SELECT company_code, report_year, partner, CAST(3 + n + nm AS INTEGER), 'closing', NULL, last_day(make_date(report_year, 12, 1)), NULL, NULL, NULL, NULL, NULL, final FROM blocks
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'customer_ledger' AS report, company_code, report_year, count(*) AS row_count
FROM (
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
lines AS (
  SELECT l.*, s.total AS opening FROM pl l JOIN ps s USING (partner_type, company_code, report_year, partner)
  WHERE l.partner_type = 'customer'
), ordered AS (
  SELECT *, month(posting_date) AS m, row_number() OVER w AS pos, opening + sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
  FROM lines WINDOW w AS (PARTITION BY company_code, report_year, partner ORDER BY posting_date, line_seq)
), months AS (
  SELECT company_code, report_year, partner, opening, m, count(*) AS n,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS d, -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS c,
         sum(amount) AS net
  FROM ordered GROUP BY ALL
), months2 AS (
  SELECT *, row_number() OVER w AS mi, sum(n) OVER (w ROWS UNBOUNDED PRECEDING) AS cum_n, sum(net) OVER (w ROWS UNBOUNDED PRECEDING) AS cum_net
  FROM months WINDOW w AS (PARTITION BY company_code, report_year, partner ORDER BY m)
), blocks AS (
  SELECT company_code, report_year, partner, opening, sum(n) AS n, count(*) AS nm, sum(d) AS d, sum(c) AS c, opening + sum(net) AS final
  FROM months GROUP BY company_code, report_year, partner, opening
)
SELECT o.company_code, o.report_year, o.partner, CAST(o.pos + m2.mi AS INTEGER) AS row_no, 'line' AS row_kind, o.line_seq,
       o.posting_date, CAST(NULL AS INTEGER) AS month, o.document_no, coalesce(o.text, o.reference, '') AS label,
       CASE WHEN o.amount > 0 THEN o.amount ELSE 0 END AS debit, CASE WHEN o.amount <= 0 THEN -o.amount ELSE 0 END AS credit, o.balance
FROM ordered o JOIN months2 m2 USING (company_code, report_year, partner, m)
UNION ALL
SELECT company_code, report_year, partner, CAST(1 + cum_n + mi AS INTEGER), 'subtotal', NULL, NULL, m, NULL, NULL, d, c, opening + cum_net FROM months2
UNION ALL
SELECT company_code, report_year, partner, 1, 'opening', NULL, make_date(report_year, 1, 1), NULL, NULL, NULL, NULL, NULL, opening FROM blocks
UNION ALL
SELECT company_code, report_year, partner, CAST(2 + n + nm AS INTEGER), 'total', NULL, NULL, NULL, NULL, NULL, d, c, final FROM blocks
UNION ALL
SELECT company_code, report_year, partner, CAST(3 + n + nm AS INTEGER), 'closing', NULL, last_day(make_date(report_year, 12, 1)), NULL, NULL, NULL, NULL, NULL, final FROM blocks
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'trial_balance' AS report, company_code, report_year, count(*) AS row_count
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
chart AS (
  SELECT CAST(code AS VARCHAR) AS code, arg_max_null(name, line_seq) AS name FROM account_chart WHERE code IS NOT NULL GROUP BY 1
),
rows AS (
  SELECT company_code, report_year, 'account' AS row_kind, account AS code, name AS label, open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit,
         0 AS r, left(account, 1) AS c, 0 AS ct, left(account, 2) AS p, 0 AS pt, account AS k
  FROM cb
  UNION ALL
  SELECT g.company_code, g.report_year, 'prefix', g.code, g.code || '-' || coalesce(ch.name, ''), open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit,
         0, left(g.code, 1), 0, g.code, 1, NULL
  FROM (SELECT company_code, report_year, left(account, 2) AS code, sum(open_debit) AS open_debit, sum(open_credit) AS open_credit, sum(move_debit) AS move_debit, sum(move_credit) AS move_credit, sum(cum_debit) AS cum_debit, sum(cum_credit) AS cum_credit, sum(close_debit) AS close_debit, sum(close_credit) AS close_credit FROM cb GROUP BY 1, 2, 3) g
  LEFT JOIN chart ch ON ch.code = g.code
  UNION ALL
  SELECT g.company_code, g.report_year, 'class', g.code, g.code || '-' || coalesce(ch.name, ''), open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit,
         0, g.code, 1, NULL, 1, NULL
  FROM (SELECT company_code, report_year, left(account, 1) AS code, sum(open_debit) AS open_debit, sum(open_credit) AS open_credit, sum(move_debit) AS move_debit, sum(move_credit) AS move_credit, sum(cum_debit) AS cum_debit, sum(cum_credit) AS cum_credit, sum(close_debit) AS close_debit, sum(close_credit) AS close_credit FROM cb GROUP BY 1, 2, 3) g
  LEFT JOIN chart ch ON ch.code = g.code
  UNION ALL
  SELECT company_code, report_year, 'section', 'bilan', NULL, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN open_debit ELSE 0 END) AS open_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN open_credit ELSE 0 END) AS open_credit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN move_debit ELSE 0 END) AS move_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN move_credit ELSE 0 END) AS move_credit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN cum_debit ELSE 0 END) AS cum_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN cum_credit ELSE 0 END) AS cum_credit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN close_debit ELSE 0 END) AS close_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN close_credit ELSE 0 END) AS close_credit, 1, NULL, 0, NULL, 0, NULL FROM cb GROUP BY 1, 2
  UNION ALL
  SELECT company_code, report_year, 'section', 'gestion', NULL, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN open_debit ELSE 0 END) AS open_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN open_credit ELSE 0 END) AS open_credit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN move_debit ELSE 0 END) AS move_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN move_credit ELSE 0 END) AS move_credit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN cum_debit ELSE 0 END) AS cum_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN cum_credit ELSE 0 END) AS cum_credit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN close_debit ELSE 0 END) AS close_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN close_credit ELSE 0 END) AS close_credit, 2, NULL, 0, NULL, 0, NULL FROM cb GROUP BY 1, 2
  UNION ALL
  SELECT company_code, report_year, 'total', 'all', NULL, sum(open_debit) AS open_debit, sum(open_credit) AS open_credit, sum(move_debit) AS move_debit, sum(move_credit) AS move_credit, sum(cum_debit) AS cum_debit, sum(cum_credit) AS cum_credit, sum(close_debit) AS close_debit, sum(close_credit) AS close_credit, 3, NULL, 0, NULL, 0, NULL FROM cb GROUP BY 1, 2
)
SELECT company_code, report_year,
       CAST(row_number() OVER (PARTITION BY company_code, report_year
            ORDER BY r, c NULLS FIRST, ct, p NULLS FIRST, pt, k NULLS FIRST) AS INTEGER) AS row_no,
       row_kind, code, label, open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit
FROM rows
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'trial_balance_detail' AS report, company_code, report_year, count(*) AS row_count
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
pairs AS (
  SELECT company_code, report_year, account, group_account, arg_min_null(account_name, line_seq) AS name,
         CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE sum(debit) END AS open_debit,
         CASE WHEN left(account, 1) IN ('6', '7', '8') THEN 0 ELSE abs(sum(credit)) END AS open_credit
  FROM op o
  WHERE EXISTS (SELECT 1 FROM ak WHERE ak.company_code = o.company_code AND ak.report_year = o.report_year)
  GROUP BY company_code, report_year, account, group_account
), pm AS (
  SELECT company_code, report_year, account, group_account,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS md, -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS mc
  FROM gl GROUP BY ALL
), d AS (
  SELECT p.*, CASE WHEN p.account = 'OHADA VIDES' THEN 0 ELSE coalesce(pm.md, 0) END AS move_debit,
         CASE WHEN p.account = 'OHADA VIDES' THEN 0 ELSE coalesce(pm.mc, 0) END AS move_credit
  FROM pairs p LEFT JOIN pm ON pm.company_code = p.company_code AND pm.report_year = p.report_year
    AND pm.account = p.account AND pm.group_account IS NOT DISTINCT FROM p.group_account
), d2 AS (SELECT *, open_debit + move_debit AS cum_debit, open_credit + move_credit AS cum_credit FROM d)
SELECT company_code, report_year, account, group_account, name, open_debit, open_credit, move_debit, move_credit,
       cum_debit, cum_credit, greatest(cum_debit - cum_credit, 0) AS close_debit, greatest(cum_credit - cum_debit, 0) AS close_credit,
       cum_debit - cum_credit AS balance
FROM d2
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'bank_trial_balance' AS report, company_code, report_year, count(*) AS row_count
FROM (
WITH bank AS (
  SELECT DISTINCT regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account FROM bank_codes
),
gl AS (
  SELECT company_code, report_year, line_seq, account, group_account, posting_date, document_no,
         CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount,
         nullif(text, '') AS text, nullif(reference, '') AS reference, offset_account
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2)
    AND posting_date BETWEEN make_date(report_year, 1, 1) AND last_day(make_date(report_year, 12, 1))
    AND account IS NOT NULL
    AND account IN (SELECT account FROM bank)
),
op AS (
  SELECT company_code, report_year, line_seq, group_account, group_account_name,
         coalesce(account, 'OHADA VIDES') AS account, account_name,
         coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
  FROM opening_balances
  WHERE coalesce(account, 'OHADA VIDES') IN (SELECT account FROM bank)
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
chart AS (
  SELECT CAST(code AS VARCHAR) AS code, arg_max_null(name, line_seq) AS name FROM account_chart WHERE code IS NOT NULL GROUP BY 1
),
rows AS (
  SELECT company_code, report_year, 'account' AS row_kind, account AS code, name AS label, open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit,
         0 AS r, left(account, 1) AS c, 0 AS ct, left(account, 2) AS p, 0 AS pt, account AS k
  FROM cb
  UNION ALL
  SELECT g.company_code, g.report_year, 'prefix', g.code, g.code || '-' || coalesce(ch.name, ''), open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit,
         0, left(g.code, 1), 0, g.code, 1, NULL
  FROM (SELECT company_code, report_year, left(account, 2) AS code, sum(open_debit) AS open_debit, sum(open_credit) AS open_credit, sum(move_debit) AS move_debit, sum(move_credit) AS move_credit, sum(cum_debit) AS cum_debit, sum(cum_credit) AS cum_credit, sum(close_debit) AS close_debit, sum(close_credit) AS close_credit FROM cb GROUP BY 1, 2, 3) g
  LEFT JOIN chart ch ON ch.code = g.code
  UNION ALL
  SELECT g.company_code, g.report_year, 'class', g.code, g.code || '-' || coalesce(ch.name, ''), open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit,
         0, g.code, 1, NULL, 1, NULL
  FROM (SELECT company_code, report_year, left(account, 1) AS code, sum(open_debit) AS open_debit, sum(open_credit) AS open_credit, sum(move_debit) AS move_debit, sum(move_credit) AS move_credit, sum(cum_debit) AS cum_debit, sum(cum_credit) AS cum_credit, sum(close_debit) AS close_debit, sum(close_credit) AS close_credit FROM cb GROUP BY 1, 2, 3) g
  LEFT JOIN chart ch ON ch.code = g.code
  UNION ALL
  SELECT company_code, report_year, 'section', 'bilan', NULL, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN open_debit ELSE 0 END) AS open_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN open_credit ELSE 0 END) AS open_credit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN move_debit ELSE 0 END) AS move_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN move_credit ELSE 0 END) AS move_credit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN cum_debit ELSE 0 END) AS cum_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN cum_credit ELSE 0 END) AS cum_credit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN close_debit ELSE 0 END) AS close_debit, sum(CASE WHEN left(account, 1) NOT IN ('6', '7', '8') THEN close_credit ELSE 0 END) AS close_credit, 1, NULL, 0, NULL, 0, NULL FROM cb GROUP BY 1, 2
  UNION ALL
  SELECT company_code, report_year, 'section', 'gestion', NULL, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN open_debit ELSE 0 END) AS open_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN open_credit ELSE 0 END) AS open_credit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN move_debit ELSE 0 END) AS move_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN move_credit ELSE 0 END) AS move_credit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN cum_debit ELSE 0 END) AS cum_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN cum_credit ELSE 0 END) AS cum_credit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN close_debit ELSE 0 END) AS close_debit, sum(CASE WHEN left(account, 1) IN ('6', '7', '8') THEN close_credit ELSE 0 END) AS close_credit, 2, NULL, 0, NULL, 0, NULL FROM cb GROUP BY 1, 2
  UNION ALL
  SELECT company_code, report_year, 'total', 'all', NULL, sum(open_debit) AS open_debit, sum(open_credit) AS open_credit, sum(move_debit) AS move_debit, sum(move_credit) AS move_credit, sum(cum_debit) AS cum_debit, sum(cum_credit) AS cum_credit, sum(close_debit) AS close_debit, sum(close_credit) AS close_credit, 3, NULL, 0, NULL, 0, NULL FROM cb GROUP BY 1, 2
)
SELECT company_code, report_year,
       CAST(row_number() OVER (PARTITION BY company_code, report_year
            ORDER BY r, c NULLS FIRST, ct, p NULLS FIRST, pt, k NULLS FIRST) AS INTEGER) AS row_no,
       row_kind, code, label, open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit
FROM rows
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'vendor_balance' AS report, company_code, report_year, count(*) AS row_count
FROM (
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
  SELECT company_code, report_year, partner, sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS md,
         -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS mc
  FROM pl WHERE partner_type = 'vendor' GROUP BY ALL
), r0 AS (
  SELECT s.company_code, s.report_year, s.partner, s.name, greatest(s.total, 0) AS open_debit, greatest(-s.total, 0) AS open_credit,
         coalesce(m.md, 0) AS move_debit, coalesce(m.mc, 0) AS move_credit
  FROM ps s LEFT JOIN mv m USING (company_code, report_year, partner) WHERE s.partner_type = 'vendor'
), r1 AS (SELECT *, open_debit + move_debit AS cum_debit, open_credit + move_credit AS cum_credit FROM r0),
r AS (SELECT *, greatest(cum_debit - cum_credit, 0) AS close_debit, greatest(cum_credit - cum_debit, 0) AS close_credit FROM r1),
ks AS (SELECT DISTINCT company_code, report_year FROM po WHERE partner_type = 'vendor')
SELECT company_code, report_year, 'partner' AS row_kind, partner, name, open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit FROM r
UNION ALL
SELECT k.company_code, k.report_year, 'total', NULL, NULL, coalesce(sum(r.open_debit), 0), coalesce(sum(r.open_credit), 0), coalesce(sum(r.move_debit), 0), coalesce(sum(r.move_credit), 0), coalesce(sum(r.cum_debit), 0), coalesce(sum(r.cum_credit), 0), coalesce(sum(r.close_debit), 0), coalesce(sum(r.close_credit), 0)
FROM ks k LEFT JOIN r USING (company_code, report_year) GROUP BY k.company_code, k.report_year
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'customer_balance' AS report, company_code, report_year, count(*) AS row_count
FROM (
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
  SELECT company_code, report_year, partner, sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS md,
         -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS mc
  FROM pl WHERE partner_type = 'customer' GROUP BY ALL
), r0 AS (
  SELECT s.company_code, s.report_year, s.partner, s.name, greatest(s.total, 0) AS open_debit, greatest(-s.total, 0) AS open_credit,
         coalesce(m.md, 0) AS move_debit, coalesce(m.mc, 0) AS move_credit
  FROM ps s LEFT JOIN mv m USING (company_code, report_year, partner) WHERE s.partner_type = 'customer'
), r1 AS (SELECT *, open_debit + move_debit AS cum_debit, open_credit + move_credit AS cum_credit FROM r0),
r AS (SELECT *, greatest(cum_debit - cum_credit, 0) AS close_debit, greatest(cum_credit - cum_debit, 0) AS close_credit FROM r1),
ks AS (SELECT DISTINCT company_code, report_year FROM po WHERE partner_type = 'customer')
SELECT company_code, report_year, 'partner' AS row_kind, partner, name, open_debit, open_credit, move_debit, move_credit, cum_debit, cum_credit, close_debit, close_credit FROM r
UNION ALL
SELECT k.company_code, k.report_year, 'total', NULL, NULL, coalesce(sum(r.open_debit), 0), coalesce(sum(r.open_credit), 0), coalesce(sum(r.move_debit), 0), coalesce(sum(r.move_credit), 0), coalesce(sum(r.cum_debit), 0), coalesce(sum(r.cum_credit), 0), coalesce(sum(r.close_debit), 0), coalesce(sum(r.close_credit), 0)
FROM ks k LEFT JOIN r USING (company_code, report_year) GROUP BY k.company_code, k.report_year
) r
GROUP BY company_code, report_year
UNION ALL
SELECT 'journal_voucher' AS report, company_code, report_year, count(*) AS row_count
FROM (
WITH vl AS (
  SELECT company_code, report_year, document_no, line_seq, posting_date, company_name, group_account, group_account_name, account,
         nullif(text, '') AS text, nullif(reference, '') AS reference,
         CASE WHEN doc_type_name = '#N/A' THEN '' ELSE doc_type_name END AS doc_type_name,
         CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year
), hd AS (
  SELECT company_code, report_year, document_no,
         arg_min_null(posting_date, (posting_date, line_seq)) AS header_date,
         arg_min_null(reference, (posting_date, line_seq)) AS header_reference,
         arg_min_null(doc_type_name, (posting_date, line_seq)) AS journal_name,
         arg_min_null(company_name, (posting_date, line_seq)) AS company_name,
         arg_min_null(group_account, (posting_date, line_seq)) AS group_account,
         count(*) AS n_lines,
         sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS debit, -sum(CASE WHEN amount <= 0 THEN amount ELSE 0 END) AS credit
  FROM vl GROUP BY company_code, report_year, document_no
)
SELECT v.company_code, v.report_year, v.document_no,
       CAST(row_number() OVER (PARTITION BY v.company_code, v.report_year, v.document_no ORDER BY v.posting_date, v.line_seq) AS INTEGER) AS row_no,
       'line' AS row_kind, v.line_seq, v.group_account, v.group_account_name, v.account, v.text,
       CASE WHEN v.amount > 0 THEN v.amount ELSE 0 END AS debit, CASE WHEN v.amount <= 0 THEN -v.amount ELSE 0 END AS credit,
       h.header_date, h.header_reference, h.journal_name
FROM vl v JOIN hd h ON h.company_code = v.company_code AND h.report_year = v.report_year AND h.document_no IS NOT DISTINCT FROM v.document_no
UNION ALL
SELECT company_code, report_year, document_no, CAST(n_lines + 1 AS INTEGER), 'total', NULL, NULL, NULL, NULL, NULL, debit, credit,
       header_date, header_reference, journal_name
FROM hd
) r
GROUP BY company_code, report_year
