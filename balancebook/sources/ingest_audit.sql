-- Problems of the uploads of the latest listing: unreadable files, missing columns, mistyped cells.
WITH t AS (
  SELECT *, regexp_replace(fiscal_year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_year, regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_account, regexp_replace(posting_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_posting,
         regexp_replace(amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_amount, regexp_replace(entry_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_entry, regexp_replace(entry_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t_time
  FROM raw_journal_rows
), c AS (
  SELECT raw_id, source_file, source_row, company_code, company_name, group_account, group_account_name, document_no,
         text, reference, doc_type, offset_account, doc_type_name, user_id,
         CASE WHEN regexp_matches(t_year, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST((CASE WHEN starts_with(t_year, '-') AND coalesce(nullif(ltrim(regexp_extract(t_year, '^[+-]?([0-9]*)', 1), '0'), ''), '0') <> '0' THEN '-' ELSE '' END
      || coalesce(nullif(ltrim(regexp_extract(t_year, '^[+-]?([0-9]*)', 1), '0'), ''), '0')) AS INTEGER) END AS fiscal_year,
         CASE WHEN account IS NULL THEN NULL WHEN regexp_matches(t_account, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN (CASE WHEN starts_with(t_account, '-') AND coalesce(nullif(ltrim(regexp_extract(t_account, '^[+-]?([0-9]*)', 1), '0'), ''), '0') <> '0' THEN '-' ELSE '' END
      || coalesce(nullif(ltrim(regexp_extract(t_account, '^[+-]?([0-9]*)', 1), '0'), ''), '0')) ELSE account END AS account,
         CASE WHEN regexp_matches(t_posting, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN TRY_CAST(try_strptime(t_posting, '%d/%m/%Y') AS DATE)
       WHEN regexp_matches(t_posting, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t_posting AS DATE)
       WHEN regexp_matches(t_posting, '^[0-9]{1,6}$') THEN CAST(DATE '1899-12-30' + CAST(t_posting AS INTEGER) AS DATE) END AS posting_date,
         CASE WHEN regexp_matches(t_amount, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(round(TRY_CAST(t_amount AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) END AS amount,
         CASE WHEN regexp_matches(t_entry, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN TRY_CAST(try_strptime(t_entry, '%d/%m/%Y') AS DATE)
       WHEN regexp_matches(t_entry, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(t_entry AS DATE)
       WHEN regexp_matches(t_entry, '^[0-9]{1,6}$') THEN CAST(DATE '1899-12-30' + CAST(t_entry AS INTEGER) AS DATE) END AS entry_date,
         CASE WHEN regexp_matches(t_time, '^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
        AND CAST(split_part(t_time, ':', 1) AS INTEGER) <= 23 AND CAST(split_part(t_time, ':', 2) AS INTEGER) <= 59
        AND CAST(split_part(t_time, ':', 3) AS INTEGER) <= 59
       THEN lpad(split_part(t_time, ':', 1), 2, '0') || ':' || split_part(t_time, ':', 2) || ':' || split_part(t_time, ':', 3) END AS entry_time,
         t_year, t_account, t_posting, t_amount, t_entry, t_time,
         fiscal_year AS raw_fiscal_year, account AS raw_account, posting_date AS raw_posting_date, amount AS raw_amount,
         entry_date AS raw_entry_date, entry_time AS raw_entry_time
  FROM t
),
files AS (
  SELECT DISTINCT path AS source_file FROM file_listings
  WHERE listed_at = (SELECT max(listed_at) FROM file_listings) AND starts_with(path, 'NEW_EXTRACTS/')
), problems AS (
  SELECT source_file, 'missing_column' AS issue, 'company_code' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(company_code) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'company_name' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(company_name) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'fiscal_year' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(raw_fiscal_year) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'group_account' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(group_account) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'group_account_name' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(group_account_name) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'account' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(raw_account) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'posting_date' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(raw_posting_date) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'document_no' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(document_no) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'amount' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(raw_amount) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'text' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(text) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'reference' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(reference) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'doc_type' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(doc_type) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'offset_account' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(offset_account) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'doc_type_name' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(doc_type_name) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'entry_date' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(raw_entry_date) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'entry_time' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(raw_entry_time) = 0
  UNION ALL
  SELECT source_file, 'missing_column' AS issue, 'user_id' AS "column", CAST(NULL AS BIGINT) AS bad_cells FROM c GROUP BY source_file HAVING count(user_id) = 0
  UNION ALL
  SELECT source_file, 'mistyped', 'fiscal_year', count(*) FILTER (WHERE raw_fiscal_year IS NOT NULL AND t_year <> '' AND fiscal_year IS NULL) FROM c GROUP BY source_file
  UNION ALL
  SELECT source_file, 'mistyped', 'account', count(*) FILTER (WHERE raw_account IS NOT NULL AND t_account <> '' AND account IS NULL) FROM c GROUP BY source_file
  UNION ALL
  SELECT source_file, 'mistyped', 'posting_date', count(*) FILTER (WHERE raw_posting_date IS NOT NULL AND t_posting <> '' AND posting_date IS NULL) FROM c GROUP BY source_file
  UNION ALL
  SELECT source_file, 'mistyped', 'amount', count(*) FILTER (WHERE raw_amount IS NOT NULL AND t_amount <> '' AND amount IS NULL) FROM c GROUP BY source_file
  UNION ALL
  SELECT source_file, 'mistyped', 'entry_date', count(*) FILTER (WHERE raw_entry_date IS NOT NULL AND t_entry <> '' AND entry_date IS NULL) FROM c GROUP BY source_file
  UNION ALL
  SELECT source_file, 'mistyped', 'entry_time', count(*) FILTER (WHERE raw_entry_time IS NOT NULL AND t_time <> '' AND entry_time IS NULL) FROM c GROUP BY source_file
)
SELECT source_file, 'unreadable' AS issue, CAST(NULL AS VARCHAR) AS "column", CAST(NULL AS BIGINT) AS bad_cells
FROM files WHERE source_file NOT IN (SELECT source_file FROM raw_journal_rows)
UNION ALL
SELECT p.* FROM problems p WHERE p.source_file IN (SELECT source_file FROM files) AND (p.issue = 'missing_column' OR p.bad_cells > 0)
