-- Cell clean-up of every journal line.
SELECT line_seq, nullif(text, '') AS text, nullif(reference, '') AS reference,
       CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS amount,
       CASE WHEN doc_type_name = '#N/A' THEN '' ELSE doc_type_name END AS doc_type_name
FROM journal_lines
