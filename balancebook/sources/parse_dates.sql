-- Posting and entry dates from day-first, ISO or serial-day text; entry times as HH:mm:ss.
WITH t AS (
  SELECT raw_id, regexp_replace(posting_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS p, regexp_replace(entry_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS e, regexp_replace(entry_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS tm FROM raw_journal_rows
)
SELECT raw_id,
  CASE WHEN regexp_matches(p, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN TRY_CAST(try_strptime(p, '%d/%m/%Y') AS DATE)
       WHEN regexp_matches(p, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p AS DATE)
       WHEN regexp_matches(p, '^[0-9]{1,6}$') THEN CAST(DATE '1899-12-30' + CAST(p AS INTEGER) AS DATE) END AS posting_date,
  CASE WHEN regexp_matches(e, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN TRY_CAST(try_strptime(e, '%d/%m/%Y') AS DATE)
       WHEN regexp_matches(e, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(e AS DATE)
       WHEN regexp_matches(e, '^[0-9]{1,6}$') THEN CAST(DATE '1899-12-30' + CAST(e AS INTEGER) AS DATE) END AS entry_date,
  CASE WHEN regexp_matches(tm, '^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
        AND CAST(split_part(tm, ':', 1) AS INTEGER) <= 23
        AND CAST(split_part(tm, ':', 2) AS INTEGER) <= 59
        AND CAST(split_part(tm, ':', 3) AS INTEGER) <= 59
       THEN lpad(split_part(tm, ':', 1), 2, '0') || ':' || split_part(tm, ':', 2) || ':' || split_part(tm, ':', 3) END AS entry_time
FROM t
