-- Per train, records tagged with build month, type, driver, manufacturer and maintenance entry.
WITH tb AS (SELECT key, value FROM (SELECT parts[1] AS key, parts[2] AS value, row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
   FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_build) WHERE len(parts) >= 2) WHERE rn = 1),
tf AS (SELECT key, value FROM (SELECT parts[1] AS key, parts[2] AS value, row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
   FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_factory) WHERE len(parts) >= 2) WHERE rn = 1),
mt AS (SELECT train_id, action, detail_1, detail_2 FROM (SELECT parts[1] AS train_id, parts[2] AS action, parts[3] AS detail_1, parts[4] AS detail_2, row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
   FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM maintenance) WHERE len(parts) >= 4) WHERE rn = 1),
tagged AS (
  SELECT t.train_id, 'TI' || tb.value AS tag FROM telemetry t JOIN tb ON tb.key = t.train_id
  UNION ALL SELECT train_id, 'TY' || atp_type FROM telemetry WHERE atp_type <> ''
  UNION ALL SELECT train_id, 'DR' || driver_id FROM telemetry WHERE driver_id <> ''
  UNION ALL SELECT t.train_id, 'FA' || tf.value FROM telemetry t JOIN tf ON tf.key = left(t.train_id, 1) AND t.train_id <> ''
  UNION ALL SELECT t.train_id, CASE WHEN mt.action = '检修' THEN 'AJX' ELSE 'AGH' END || mt.detail_1 || mt.detail_2
            FROM telemetry t JOIN mt ON mt.train_id = t.train_id WHERE mt.action <> ''
)
SELECT train_id, tag, count(*) AS records FROM tagged GROUP BY 1, 2
