WITH fields AS (
  SELECT 'train' AS kind, path, line_no, string_split(line, '|') AS parts FROM train_build
  UNION ALL SELECT 'balise', path, line_no, string_split(line, chr(9)) FROM balise_build
  UNION ALL SELECT 'signal', path, line_no, string_split(line, '|') FROM signal_build
), entries AS (
  SELECT kind, parts[1] AS id, arg_max(parts[2], (path, line_no)) AS build_month, count(DISTINCT parts[2]) AS months
  FROM fields WHERE len(parts) >= 2 GROUP BY ALL
), used AS (
  SELECT kind, id, count(*) AS records
  FROM (SELECT 'train' AS kind, train_id AS id FROM telemetry UNION ALL SELECT 'balise', balise_id FROM telemetry
    UNION ALL SELECT 'signal', signal_id FROM telemetry) GROUP BY ALL
)
SELECT kind, id, build_month,
  CASE WHEN build_month IS NULL THEN 'missing' WHEN build_month = '' THEN 'empty'
    WHEN NOT regexp_full_match(build_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'malformed' WHEN months > 1 THEN 'conflict' END AS problem,
  coalesce(records, 0) AS records
FROM used FULL JOIN entries USING (kind, id)
WHERE id <> '' AND problem IS NOT NULL
