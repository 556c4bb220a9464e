-- Company change-file lines checked and typed; _ok marks good lines.
WITH split AS (
  SELECT change_date, change_kind, line_no, line, string_split(line, ',') AS f FROM company_changes
)
SELECT change_date, change_kind, line_no, line,
  CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS company_id,
  CASE WHEN f[2] <> '' THEN f[2] END AS company_name,
  len(f) = 2 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AS _ok
FROM split
