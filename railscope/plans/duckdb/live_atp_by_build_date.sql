-- Final live totals of atp faults by build date, over parsed, uncleansed landed lines.
WITH parsed AS (
  SELECT parts[1] AS atp_type, parts[2] AS train_id, parts[3] AS train_num, parts[4] AS bureau, parts[5] AS via_bureau, parts[6] AS cross_day, parts[7] AS head_driver_id, parts[8] AS data_time, parts[9] AS speed, parts[10] AS level, parts[11] AS mileage, parts[12] AS braking, parts[13] AS emergency_brake_speed, parts[14] AS service_brake_speed, parts[15] AS run_distance, parts[16] AS direction, parts[17] AS line_id, parts[18] AS atp_error, parts[19] AS balise_id, parts[20] AS balise_mile, parts[21] AS balise_type, parts[22] AS balise_direction, parts[23] AS balise_line_id, parts[24] AS balise_bureau, parts[25] AS balise_num, parts[26] AS balise_station, parts[27] AS balise_error, parts[28] AS signal_id, parts[29] AS signal_name, parts[30] AS signal_station, parts[31] AS signal_mile, parts[32] AS signal_direction, parts[33] AS signal_line_id, parts[34] AS signal_longitude, parts[35] AS signal_latitude, parts[36] AS signal_error, parts[37] AS next_signal_id, parts[38] AS next_signal_name, parts[39] AS next_signal_station, parts[40] AS next_signal_mile, parts[41] AS next_signal_direction, parts[42] AS next_signal_line_id, parts[43] AS next_signal_longitude, parts[44] AS next_signal_latitude, parts[45] AS driver_id, parts[46] AS driver_name, parts[47] AS driver_phone, parts[48] AS driver_option, parts[49] AS driver_validity, parts[50] AS run_direction, parts[51] AS uuid, parts[52] AS temperature, parts[53] AS road, parts[54] AS weather, parts[55] AS humidity
  FROM (SELECT string_split(line, '|') AS parts FROM log_lines) WHERE len(parts) >= 55), tb AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_build)
    WHERE len(parts) >= 2) WHERE rn = 1)
SELECT build_date,
       count(*) AS data_all,
       count(*) FILTER (WHERE atp_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS main,
       count(*) FILTER (WHERE cat = 2) AS wifi,
       count(*) FILTER (WHERE cat = 3) AS balise,
       count(*) FILTER (WHERE cat = 4) AS tcr,
       count(*) FILTER (WHERE cat = 5) AS speed,
       count(*) FILTER (WHERE cat = 6) AS dmi,
       count(*) FILTER (WHERE cat = 7) AS tiu,
       count(*) FILTER (WHERE cat = 8) AS jru
FROM (SELECT coalesce(tb.value, p.train_id) AS build_date, p.atp_error AS atp_error, CASE WHEN contains(p.atp_error, '车载主机') THEN 1 WHEN contains(p.atp_error, '无线传输单元') THEN 2 WHEN contains(p.atp_error, '应答器信息接收单元') THEN 3 WHEN contains(p.atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(p.atp_error, '测速测距单元') THEN 5 WHEN contains(p.atp_error, '人机交互接口单元') THEN 6 WHEN contains(p.atp_error, '列车接口单元') THEN 7 WHEN contains(p.atp_error, '司法记录单元') THEN 8 END AS cat
      FROM parsed p
  LEFT JOIN tb ON tb.key = p.train_id)
GROUP BY build_date
