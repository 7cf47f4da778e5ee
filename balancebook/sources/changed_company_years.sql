-- Input sets whose files differ between the earliest and the latest listing.
WITH f AS (
  SELECT listed_at, path, size_bytes, modified_at,
    split_part(path, '/', 1) AS tree,
    regexp_replace(regexp_replace(regexp_replace(path, '^.*/', ''), '\.xlsx$', '', 'i'), '\s+lot[0-9]+$', '') AS stem
  FROM file_listings
), g AS (
  SELECT listed_at, path, size_bytes, modified_at, tree,
    CASE WHEN starts_with(tree, 'ALL_') OR tree = 'NEW_EXTRACTS' THEN split_part(path, '/', 2)
         ELSE regexp_split_to_array(trim(stem), '\s+')[-2] END AS company_code,
    TRY_CAST(CASE WHEN starts_with(tree, 'ALL_') OR tree = 'NEW_EXTRACTS' THEN split_part(path, '/', 3)
         ELSE regexp_split_to_array(trim(stem), '\s+')[-1] END AS INTEGER) AS report_year
  FROM f
), lo AS (SELECT * FROM g WHERE listed_at = (SELECT min(listed_at) FROM g)),
   hi AS (SELECT * FROM g WHERE listed_at = (SELECT max(listed_at) FROM g)),
files AS (
  SELECT coalesce(lo.tree, hi.tree) AS tree, coalesce(lo.company_code, hi.company_code) AS company_code,
         coalesce(lo.report_year, hi.report_year) AS report_year,
         lo.path IS NULL AS only_new, hi.path IS NULL AS only_old,
         lo.size_bytes IS DISTINCT FROM hi.size_bytes OR lo.modified_at IS DISTINCT FROM hi.modified_at AS differs
  FROM lo FULL OUTER JOIN hi ON lo.path = hi.path
), sets AS (
  SELECT tree, company_code, report_year,
         bool_and(only_new) AS all_new, bool_and(only_old) AS all_old,
         count(*) FILTER (WHERE differs) AS n_changed_files
  FROM files GROUP BY ALL
)
SELECT tree, company_code, report_year,
       CASE WHEN all_new THEN 'added' WHEN all_old THEN 'removed' ELSE 'modified' END AS change,
       n_changed_files
FROM sets WHERE n_changed_files > 0
