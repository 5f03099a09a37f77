-- Per train, milliseconds until the next record, summed per condition label.
WITH r AS (
  SELECT train_id, epoch_ms(strptime(data_time, '%Y%m%d%H%M%S')) AS t, uuid,
         CASE WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) >= 0 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 20 THEN 'hum:0~20' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 20 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 40 THEN 'hum:20~40' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 40 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 60 THEN 'hum:40~60' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 60 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 80 THEN 'hum:60~80' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 80 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 100 THEN 'hum:80~100' ELSE 'hum:数据不合法' END AS hum,
         CASE WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) >= -30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= -10 THEN 'tem:-30~-10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > -10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 10 THEN 'tem:-10~10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 30 THEN 'tem:10~30' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 50 THEN 'tem:30~50' ELSE 'tem:数据不合法' END AS tem,
         'wea:' || weather AS wea,
         CASE WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'spe:0~100' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 100 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 200 THEN 'spe:100~200' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 200 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 300 THEN 'spe:200~300' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 300 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 350 THEN 'spe:300~350' ELSE 'spe:数据不合法' END AS spe
  FROM telemetry
  WHERE regexp_full_match(data_time, '[0-9]{14}') AND try_strptime(data_time, '%Y%m%d%H%M%S') IS NOT NULL
), g AS (
  SELECT *, lead(t) OVER (PARTITION BY train_id ORDER BY t, uuid, hum, tem, wea, spe) AS nt FROM r
)
SELECT train_id, tag, CAST(sum(nt - t) AS BIGINT) AS duration_ms
FROM (SELECT train_id, t, nt, unnest([hum, tem, wea, spe]) AS tag FROM g WHERE nt IS NOT NULL)
GROUP BY 1, 2
