-- Last maintenance line with at least four fields per train.
SELECT train_id, action, detail_1, detail_2 FROM (
  SELECT parts[1] AS train_id, parts[2] AS action, parts[3] AS detail_1, parts[4] AS detail_2,
         row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
  FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM maintenance) WHERE len(parts) >= 4)
WHERE rn = 1
