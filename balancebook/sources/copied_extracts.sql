-- Files of one folder with the same lines, each equally often; the one with the smallest line_seq is the original.
WITH f AS (
  SELECT source_file, regexp_extract(source_file, '^(.*)/', 1) AS folder, min(line_seq) AS first_line, count(*) AS n_lines,
         coalesce(sum(amount) FILTER (amount > 0), 0) AS debit, -coalesce(sum(amount) FILTER (amount <= 0), 0) AS credit,
         list_sort(list(concat_ws('|', coalesce('=' || document_no, '-'), coalesce('=' || posting_date, '-'),
                                  coalesce('=' || group_account, '-'), coalesce('=' || account, '-'), coalesce('=' || amount, '-')))) AS lines
  FROM journal_lines GROUP BY source_file
), o AS (
  SELECT *, arg_min(source_file, first_line) OVER (PARTITION BY folder, lines) AS original_file FROM f
)
SELECT source_file, original_file, n_lines, debit, credit FROM o WHERE source_file <> original_file
