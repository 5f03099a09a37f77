-- Every live report's final fault counters, unpivoted (data_all excluded).
WITH parsed AS (
  SELECT parts[1] AS atp_type, parts[2] AS train_id, parts[3] AS train_num, parts[4] AS bureau, parts[5] AS via_bureau, parts[6] AS cross_day, parts[7] AS head_driver_id, parts[8] AS data_time, parts[9] AS speed, parts[10] AS level, parts[11] AS mileage, parts[12] AS braking, parts[13] AS emergency_brake_speed, parts[14] AS service_brake_speed, parts[15] AS run_distance, parts[16] AS direction, parts[17] AS line_id, parts[18] AS atp_error, parts[19] AS balise_id, parts[20] AS balise_mile, parts[21] AS balise_type, parts[22] AS balise_direction, parts[23] AS balise_line_id, parts[24] AS balise_bureau, parts[25] AS balise_num, parts[26] AS balise_station, parts[27] AS balise_error, parts[28] AS signal_id, parts[29] AS signal_name, parts[30] AS signal_station, parts[31] AS signal_mile, parts[32] AS signal_direction, parts[33] AS signal_line_id, parts[34] AS signal_longitude, parts[35] AS signal_latitude, parts[36] AS signal_error, parts[37] AS next_signal_id, parts[38] AS next_signal_name, parts[39] AS next_signal_station, parts[40] AS next_signal_mile, parts[41] AS next_signal_direction, parts[42] AS next_signal_line_id, parts[43] AS next_signal_longitude, parts[44] AS next_signal_latitude, parts[45] AS driver_id, parts[46] AS driver_name, parts[47] AS driver_phone, parts[48] AS driver_option, parts[49] AS driver_validity, parts[50] AS run_direction, parts[51] AS uuid, parts[52] AS temperature, parts[53] AS road, parts[54] AS weather, parts[55] AS humidity
  FROM (SELECT string_split(line, '|') AS parts FROM log_lines) WHERE len(parts) >= 55), tb AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_build)
    WHERE len(parts) >= 2) WHERE rn = 1), tf AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_factory)
    WHERE len(parts) >= 2) WHERE rn = 1), bb AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS parts FROM balise_build)
    WHERE len(parts) >= 2) WHERE rn = 1), sb AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM signal_build)
    WHERE len(parts) >= 2) WHERE rn = 1), k AS (SELECT p.*, tb.value AS tb_value, tf.value AS tf_value, bb.value AS bb_value, sb.value AS sb_value FROM parsed p
  LEFT JOIN tb ON tb.key = p.train_id
  LEFT JOIN tf ON tf.key = left(p.train_id, 1) AND p.train_id <> ''
  LEFT JOIN bb ON bb.key = p.balise_id
  LEFT JOIN sb ON sb.key = p.signal_id), r_atp_by_build_date AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT coalesce(p.tb_value, p.train_id) AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_bureau AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT p.bureau AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_type AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT p.atp_type AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_factory AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT coalesce(p.tf_value, p.train_id) AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_speed AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'spe:0~100' WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 100 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 200 THEN 'spe:100~200' WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 200 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 300 THEN 'spe:200~300' WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 300 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 350 THEN 'spe:300~350' ELSE 'spe:数据不合法' END AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_temperature AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= -30 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= -10 THEN 'tem:-30~-10' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > -10 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 10 THEN 'tem:-10~10' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 10 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 30 THEN 'tem:10~30' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 30 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 50 THEN 'tem:30~50' ELSE 'tem:数据不合法' END AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_weather AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT 'wea:' || p.weather AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_humidity AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 20 THEN 'hum:0~20' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 20 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 40 THEN 'hum:20~40' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 40 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 60 THEN 'hum:40~60' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 60 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 80 THEN 'hum:60~80' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 80 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'hum:80~100' ELSE 'hum:数据不合法' END AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_driver AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT p.head_driver_id AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_atp_by_train AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
  FROM (SELECT p.train_id AS k, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat FROM k p)
  GROUP BY k), r_balise_by_build_date AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
  FROM (SELECT coalesce(p.bb_value, p.balise_id) AS k, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_balise_by_bureau AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
  FROM (SELECT p.balise_bureau AS k, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_balise_by_speed AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'spe:0~100' WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 100 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 200 THEN 'spe:100~200' WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 200 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 300 THEN 'spe:200~300' WHEN (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 300 AND (CASE WHEN try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 350 THEN 'spe:300~350' ELSE 'spe:数据不合法' END AS k, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_balise_by_temperature AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= -30 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= -10 THEN 'tem:-30~-10' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > -10 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 10 THEN 'tem:-10~10' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 10 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 30 THEN 'tem:10~30' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 30 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 50 THEN 'tem:30~50' ELSE 'tem:数据不合法' END AS k, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_balise_by_weather AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
  FROM (SELECT 'wea:' || p.weather AS k, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_balise_by_humidity AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 20 THEN 'hum:0~20' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 20 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 40 THEN 'hum:20~40' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 40 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 60 THEN 'hum:40~60' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 60 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 80 THEN 'hum:60~80' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 80 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'hum:80~100' ELSE 'hum:数据不合法' END AS k, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_balise_by_id AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
  FROM (SELECT p.balise_id AS k, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_signal_by_build_date AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
  FROM (SELECT coalesce(p.sb_value, p.signal_id) AS k, p.signal_error AS signal_error, CASE WHEN contains(p.signal_error, '电源') THEN 1 WHEN contains(p.signal_error, '灯泡') THEN 2 WHEN contains(p.signal_error, '开灯继电器') THEN 3 WHEN contains(p.signal_error, '信号机接口电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_signal_by_temperature AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= -30 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= -10 THEN 'tem:-30~-10' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > -10 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 10 THEN 'tem:-10~10' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 10 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 30 THEN 'tem:10~30' WHEN (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 30 AND (CASE WHEN try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.temperature, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 50 THEN 'tem:30~50' ELSE 'tem:数据不合法' END AS k, p.signal_error AS signal_error, CASE WHEN contains(p.signal_error, '电源') THEN 1 WHEN contains(p.signal_error, '灯泡') THEN 2 WHEN contains(p.signal_error, '开灯继电器') THEN 3 WHEN contains(p.signal_error, '信号机接口电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_signal_by_weather AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
  FROM (SELECT 'wea:' || p.weather AS k, p.signal_error AS signal_error, CASE WHEN contains(p.signal_error, '电源') THEN 1 WHEN contains(p.signal_error, '灯泡') THEN 2 WHEN contains(p.signal_error, '开灯继电器') THEN 3 WHEN contains(p.signal_error, '信号机接口电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_signal_by_humidity AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
  FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 20 THEN 'hum:0~20' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 20 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 40 THEN 'hum:20~40' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 40 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 60 THEN 'hum:40~60' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 60 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 80 THEN 'hum:60~80' WHEN (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 80 AND (CASE WHEN try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(p.humidity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'hum:80~100' ELSE 'hum:数据不合法' END AS k, p.signal_error AS signal_error, CASE WHEN contains(p.signal_error, '电源') THEN 1 WHEN contains(p.signal_error, '灯泡') THEN 2 WHEN contains(p.signal_error, '开灯继电器') THEN 3 WHEN contains(p.signal_error, '信号机接口电路') THEN 4 END AS cat FROM k p)
  GROUP BY k), r_signal_by_id AS (
  SELECT k, count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
  FROM (SELECT p.signal_id AS k, p.signal_error AS signal_error, CASE WHEN contains(p.signal_error, '电源') THEN 1 WHEN contains(p.signal_error, '灯泡') THEN 2 WHEN contains(p.signal_error, '开灯继电器') THEN 3 WHEN contains(p.signal_error, '信号机接口电路') THEN 4 END AS cat FROM k p)
  GROUP BY k)
SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_build_date UNION ALL SELECT 'atp' AS family, 'by_build_date' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_build_date
UNION ALL
SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_bureau UNION ALL SELECT 'atp' AS family, 'by_bureau' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_bureau
UNION ALL
SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_type UNION ALL SELECT 'atp' AS family, 'by_type' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_type
UNION ALL
SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_factory UNION ALL SELECT 'atp' AS family, 'by_factory' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_factory
UNION ALL
SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_speed UNION ALL SELECT 'atp' AS family, 'by_speed' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_speed
UNION ALL
SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_temperature UNION ALL SELECT 'atp' AS family, 'by_temperature' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_temperature
UNION ALL
SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_weather UNION ALL SELECT 'atp' AS family, 'by_weather' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_weather
UNION ALL
SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_humidity UNION ALL SELECT 'atp' AS family, 'by_humidity' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_humidity
UNION ALL
SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_driver UNION ALL SELECT 'atp' AS family, 'by_driver' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_driver
UNION ALL
SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'main' AS metric, CAST(main AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'wifi' AS metric, CAST(wifi AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'tcr' AS metric, CAST(tcr AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'speed' AS metric, CAST(speed AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'dmi' AS metric, CAST(dmi AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'tiu' AS metric, CAST(tiu AS BIGINT) AS value FROM r_atp_by_train UNION ALL SELECT 'atp' AS family, 'by_train' AS dimension, k AS key, 'jru' AS metric, CAST(jru AS BIGINT) AS value FROM r_atp_by_train
UNION ALL
SELECT 'balise' AS family, 'by_build_date' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_balise_by_build_date UNION ALL SELECT 'balise' AS family, 'by_build_date' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_balise_by_build_date UNION ALL SELECT 'balise' AS family, 'by_build_date' AS dimension, k AS key, 'switch' AS metric, CAST(switch AS BIGINT) AS value FROM r_balise_by_build_date UNION ALL SELECT 'balise' AS family, 'by_build_date' AS dimension, k AS key, 'switch_machine' AS metric, CAST(switch_machine AS BIGINT) AS value FROM r_balise_by_build_date UNION ALL SELECT 'balise' AS family, 'by_build_date' AS dimension, k AS key, 'track_circuit' AS metric, CAST(track_circuit AS BIGINT) AS value FROM r_balise_by_build_date
UNION ALL
SELECT 'balise' AS family, 'by_bureau' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_balise_by_bureau UNION ALL SELECT 'balise' AS family, 'by_bureau' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_balise_by_bureau UNION ALL SELECT 'balise' AS family, 'by_bureau' AS dimension, k AS key, 'switch' AS metric, CAST(switch AS BIGINT) AS value FROM r_balise_by_bureau UNION ALL SELECT 'balise' AS family, 'by_bureau' AS dimension, k AS key, 'switch_machine' AS metric, CAST(switch_machine AS BIGINT) AS value FROM r_balise_by_bureau UNION ALL SELECT 'balise' AS family, 'by_bureau' AS dimension, k AS key, 'track_circuit' AS metric, CAST(track_circuit AS BIGINT) AS value FROM r_balise_by_bureau
UNION ALL
SELECT 'balise' AS family, 'by_speed' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_balise_by_speed UNION ALL SELECT 'balise' AS family, 'by_speed' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_balise_by_speed UNION ALL SELECT 'balise' AS family, 'by_speed' AS dimension, k AS key, 'switch' AS metric, CAST(switch AS BIGINT) AS value FROM r_balise_by_speed UNION ALL SELECT 'balise' AS family, 'by_speed' AS dimension, k AS key, 'switch_machine' AS metric, CAST(switch_machine AS BIGINT) AS value FROM r_balise_by_speed UNION ALL SELECT 'balise' AS family, 'by_speed' AS dimension, k AS key, 'track_circuit' AS metric, CAST(track_circuit AS BIGINT) AS value FROM r_balise_by_speed
UNION ALL
SELECT 'balise' AS family, 'by_temperature' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_balise_by_temperature UNION ALL SELECT 'balise' AS family, 'by_temperature' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_balise_by_temperature UNION ALL SELECT 'balise' AS family, 'by_temperature' AS dimension, k AS key, 'switch' AS metric, CAST(switch AS BIGINT) AS value FROM r_balise_by_temperature UNION ALL SELECT 'balise' AS family, 'by_temperature' AS dimension, k AS key, 'switch_machine' AS metric, CAST(switch_machine AS BIGINT) AS value FROM r_balise_by_temperature UNION ALL SELECT 'balise' AS family, 'by_temperature' AS dimension, k AS key, 'track_circuit' AS metric, CAST(track_circuit AS BIGINT) AS value FROM r_balise_by_temperature
UNION ALL
SELECT 'balise' AS family, 'by_weather' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_balise_by_weather UNION ALL SELECT 'balise' AS family, 'by_weather' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_balise_by_weather UNION ALL SELECT 'balise' AS family, 'by_weather' AS dimension, k AS key, 'switch' AS metric, CAST(switch AS BIGINT) AS value FROM r_balise_by_weather UNION ALL SELECT 'balise' AS family, 'by_weather' AS dimension, k AS key, 'switch_machine' AS metric, CAST(switch_machine AS BIGINT) AS value FROM r_balise_by_weather UNION ALL SELECT 'balise' AS family, 'by_weather' AS dimension, k AS key, 'track_circuit' AS metric, CAST(track_circuit AS BIGINT) AS value FROM r_balise_by_weather
UNION ALL
SELECT 'balise' AS family, 'by_humidity' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_balise_by_humidity UNION ALL SELECT 'balise' AS family, 'by_humidity' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_balise_by_humidity UNION ALL SELECT 'balise' AS family, 'by_humidity' AS dimension, k AS key, 'switch' AS metric, CAST(switch AS BIGINT) AS value FROM r_balise_by_humidity UNION ALL SELECT 'balise' AS family, 'by_humidity' AS dimension, k AS key, 'switch_machine' AS metric, CAST(switch_machine AS BIGINT) AS value FROM r_balise_by_humidity UNION ALL SELECT 'balise' AS family, 'by_humidity' AS dimension, k AS key, 'track_circuit' AS metric, CAST(track_circuit AS BIGINT) AS value FROM r_balise_by_humidity
UNION ALL
SELECT 'balise' AS family, 'by_id' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_balise_by_id UNION ALL SELECT 'balise' AS family, 'by_id' AS dimension, k AS key, 'balise' AS metric, CAST(balise AS BIGINT) AS value FROM r_balise_by_id UNION ALL SELECT 'balise' AS family, 'by_id' AS dimension, k AS key, 'switch' AS metric, CAST(switch AS BIGINT) AS value FROM r_balise_by_id UNION ALL SELECT 'balise' AS family, 'by_id' AS dimension, k AS key, 'switch_machine' AS metric, CAST(switch_machine AS BIGINT) AS value FROM r_balise_by_id UNION ALL SELECT 'balise' AS family, 'by_id' AS dimension, k AS key, 'track_circuit' AS metric, CAST(track_circuit AS BIGINT) AS value FROM r_balise_by_id
UNION ALL
SELECT 'signal' AS family, 'by_build_date' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_signal_by_build_date UNION ALL SELECT 'signal' AS family, 'by_build_date' AS dimension, k AS key, 'power' AS metric, CAST(power AS BIGINT) AS value FROM r_signal_by_build_date UNION ALL SELECT 'signal' AS family, 'by_build_date' AS dimension, k AS key, 'bulb' AS metric, CAST(bulb AS BIGINT) AS value FROM r_signal_by_build_date UNION ALL SELECT 'signal' AS family, 'by_build_date' AS dimension, k AS key, 'relay' AS metric, CAST(relay AS BIGINT) AS value FROM r_signal_by_build_date UNION ALL SELECT 'signal' AS family, 'by_build_date' AS dimension, k AS key, 'interface_circuit' AS metric, CAST(interface_circuit AS BIGINT) AS value FROM r_signal_by_build_date
UNION ALL
SELECT 'signal' AS family, 'by_temperature' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_signal_by_temperature UNION ALL SELECT 'signal' AS family, 'by_temperature' AS dimension, k AS key, 'power' AS metric, CAST(power AS BIGINT) AS value FROM r_signal_by_temperature UNION ALL SELECT 'signal' AS family, 'by_temperature' AS dimension, k AS key, 'bulb' AS metric, CAST(bulb AS BIGINT) AS value FROM r_signal_by_temperature UNION ALL SELECT 'signal' AS family, 'by_temperature' AS dimension, k AS key, 'relay' AS metric, CAST(relay AS BIGINT) AS value FROM r_signal_by_temperature UNION ALL SELECT 'signal' AS family, 'by_temperature' AS dimension, k AS key, 'interface_circuit' AS metric, CAST(interface_circuit AS BIGINT) AS value FROM r_signal_by_temperature
UNION ALL
SELECT 'signal' AS family, 'by_weather' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_signal_by_weather UNION ALL SELECT 'signal' AS family, 'by_weather' AS dimension, k AS key, 'power' AS metric, CAST(power AS BIGINT) AS value FROM r_signal_by_weather UNION ALL SELECT 'signal' AS family, 'by_weather' AS dimension, k AS key, 'bulb' AS metric, CAST(bulb AS BIGINT) AS value FROM r_signal_by_weather UNION ALL SELECT 'signal' AS family, 'by_weather' AS dimension, k AS key, 'relay' AS metric, CAST(relay AS BIGINT) AS value FROM r_signal_by_weather UNION ALL SELECT 'signal' AS family, 'by_weather' AS dimension, k AS key, 'interface_circuit' AS metric, CAST(interface_circuit AS BIGINT) AS value FROM r_signal_by_weather
UNION ALL
SELECT 'signal' AS family, 'by_humidity' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_signal_by_humidity UNION ALL SELECT 'signal' AS family, 'by_humidity' AS dimension, k AS key, 'power' AS metric, CAST(power AS BIGINT) AS value FROM r_signal_by_humidity UNION ALL SELECT 'signal' AS family, 'by_humidity' AS dimension, k AS key, 'bulb' AS metric, CAST(bulb AS BIGINT) AS value FROM r_signal_by_humidity UNION ALL SELECT 'signal' AS family, 'by_humidity' AS dimension, k AS key, 'relay' AS metric, CAST(relay AS BIGINT) AS value FROM r_signal_by_humidity UNION ALL SELECT 'signal' AS family, 'by_humidity' AS dimension, k AS key, 'interface_circuit' AS metric, CAST(interface_circuit AS BIGINT) AS value FROM r_signal_by_humidity
UNION ALL
SELECT 'signal' AS family, 'by_id' AS dimension, k AS key, 'all_error' AS metric, CAST(all_error AS BIGINT) AS value FROM r_signal_by_id UNION ALL SELECT 'signal' AS family, 'by_id' AS dimension, k AS key, 'power' AS metric, CAST(power AS BIGINT) AS value FROM r_signal_by_id UNION ALL SELECT 'signal' AS family, 'by_id' AS dimension, k AS key, 'bulb' AS metric, CAST(bulb AS BIGINT) AS value FROM r_signal_by_id UNION ALL SELECT 'signal' AS family, 'by_id' AS dimension, k AS key, 'relay' AS metric, CAST(relay AS BIGINT) AS value FROM r_signal_by_id UNION ALL SELECT 'signal' AS family, 'by_id' AS dimension, k AS key, 'interface_circuit' AS metric, CAST(interface_circuit AS BIGINT) AS value FROM r_signal_by_id
