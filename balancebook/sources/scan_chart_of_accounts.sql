-- Chart code to name; the row with the largest line_seq wins, null name included.
SELECT CAST(code AS VARCHAR) AS code, arg_max_null(name, line_seq) AS name
FROM account_chart
WHERE code IS NOT NULL
GROUP BY 1
