-- All per-train record-count tags: fault context and attributes.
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
),
fc AS (
SELECT train_id, 'PA' || hum || '/' || tem || '/' || wea || '/' || spe || ':' || atp_error AS tag, count(*) AS records
FROM (SELECT train_id, atp_error,
         CASE WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) >= 0 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 20 THEN 'hum:0~20' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 20 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 40 THEN 'hum:20~40' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 40 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 60 THEN 'hum:40~60' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 60 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 80 THEN 'hum:60~80' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 80 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 100 THEN 'hum:80~100' ELSE 'hum:数据不合法' END AS hum,
         CASE WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) >= -30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= -10 THEN 'tem:-30~-10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > -10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 10 THEN 'tem:-10~10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 30 THEN 'tem:10~30' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 50 THEN 'tem:30~50' ELSE 'tem:数据不合法' END AS tem,
         'wea:' || weather AS wea,
         CASE WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'spe:0~100' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 100 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 200 THEN 'spe:100~200' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 200 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 300 THEN 'spe:200~300' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 300 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 350 THEN 'spe:300~350' ELSE 'spe:数据不合法' END AS spe
      FROM telemetry WHERE atp_error <> '')
GROUP BY 1, 2
)
SELECT train_id, tag, count(*) AS records FROM tagged GROUP BY 1, 2
UNION ALL
SELECT train_id, tag, records FROM fc
