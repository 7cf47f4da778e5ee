-- Cash flow of months 1-12: bank movements, and the other lines of their documents by account prefix.
WITH b AS (
  SELECT DISTINCT regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account FROM bank_codes
), l AS (
  SELECT company_code, report_year, month(posting_date) AS month, document_no, account, CAST(trunc(coalesce(amount, 0)) AS DECIMAL(18, 2)) AS amount,
         account IN (SELECT account FROM b WHERE account <> '') AS bank
  FROM journal_lines
  WHERE company_code = split_part(source_file, '/', 2) AND year(posting_date) = report_year AND account IS NOT NULL
), e AS (
  SELECT * FROM l WHERE NOT bank
    AND (company_code, report_year, document_no) IN (SELECT (company_code, report_year, document_no) FROM l WHERE bank AND document_no IS NOT NULL)
), f AS (
  SELECT company_code, report_year, month, left(account, 2) AS code, coalesce(-sum(amount) FILTER (amount < 0), 0) AS inflow,
         coalesce(sum(amount) FILTER (amount > 0), 0) AS outflow
  FROM e GROUP BY ALL
), m AS (
  SELECT company_code, report_year, month FROM l WHERE bank UNION SELECT company_code, report_year, month FROM e
), t AS (
  SELECT m.*, coalesce(sum(l.amount) FILTER (l.amount > 0), 0) AS inflow, coalesce(-sum(l.amount) FILTER (l.amount < 0), 0) AS outflow
  FROM m LEFT JOIN l ON l.bank AND l.company_code = m.company_code AND l.report_year = m.report_year AND l.month = m.month
  GROUP BY ALL
), u AS (
  SELECT t.company_code, t.report_year, t.month, t.inflow - t.outflow - coalesce(sum(f.inflow - f.outflow), 0) AS rest
  FROM t LEFT JOIN f USING (company_code, report_year, month) GROUP BY t.company_code, t.report_year, t.month, t.inflow, t.outflow
), ch AS (SELECT code, arg_max_null(name, line_seq) AS name FROM account_chart WHERE code IS NOT NULL GROUP BY code)
SELECT company_code, report_year, month, 'flow' AS row_kind, f.code, ch.name, inflow, outflow, inflow - outflow AS net FROM f LEFT JOIN ch ON ch.code = f.code
UNION ALL SELECT company_code, report_year, month, 'total', NULL, NULL, inflow, outflow, inflow - outflow FROM t
UNION ALL SELECT company_code, report_year, month, 'unexplained', NULL, NULL, greatest(rest, 0), greatest(-rest, 0), rest FROM u
