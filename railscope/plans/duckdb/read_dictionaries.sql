-- Five dictionaries, one row per (dictionary, key), the last line winning.
SELECT 'train_build' AS dictionary, key, value FROM (
  SELECT parts[1] AS key, parts[2] AS value,
         row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
  FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_build) WHERE len(parts) >= 2)
WHERE rn = 1
UNION ALL
SELECT 'balise_build' AS dictionary, key, value FROM (
  SELECT parts[1] AS key, parts[2] AS value,
         row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
  FROM (SELECT path, line_no, string_split(line, chr(9)) AS parts FROM balise_build) WHERE len(parts) >= 2)
WHERE rn = 1
UNION ALL
SELECT 'signal_build' AS dictionary, key, value FROM (
  SELECT parts[1] AS key, parts[2] AS value,
         row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
  FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM signal_build) WHERE len(parts) >= 2)
WHERE rn = 1
UNION ALL
SELECT 'train_factory' AS dictionary, key, value FROM (
  SELECT parts[1] AS key, parts[2] AS value,
         row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
  FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_factory) WHERE len(parts) >= 2)
WHERE rn = 1
UNION ALL
SELECT 'train_model' AS dictionary, key, value FROM (
  SELECT parts[1] AS key, parts[2] AS value,
         row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
  FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_model) WHERE len(parts) >= 2)
WHERE rn = 1
