-- Account codes and fiscal years of uploaded rows in canonical form.
WITH t AS (
  SELECT raw_id, account AS raw_account, regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS a, regexp_replace(fiscal_year, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS y FROM raw_journal_rows
), parts AS (
  SELECT *,
    regexp_matches(a, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS a_num,
    coalesce(nullif(ltrim(regexp_extract(a, '^[+-]?([0-9]*)', 1), '0'), ''), '0') AS a_int,
    regexp_matches(y, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS y_num,
    coalesce(nullif(ltrim(regexp_extract(y, '^[+-]?([0-9]*)', 1), '0'), ''), '0') AS y_int,
    starts_with(a, '-') AS a_neg, starts_with(y, '-') AS y_neg
  FROM t
)
SELECT raw_id,
  CASE WHEN raw_account IS NULL THEN NULL
       WHEN a_num THEN (CASE WHEN a_neg AND a_int <> '0' THEN '-' ELSE '' END) || a_int
       ELSE raw_account END AS account,
  CASE WHEN y_num THEN TRY_CAST((CASE WHEN y_neg AND y_int <> '0' THEN '-' ELSE '' END) || y_int AS INTEGER) END AS fiscal_year
FROM parts
