-- ATP faults per bureau over parsed and cleansed landed lines.
WITH cleansed AS (
SELECT atp_type,
       train_id,
       train_num,
       bureau,
       via_bureau,
       cross_day,
       head_driver_id,
       CASE WHEN (starts_with(atp_type, '300T') AND NOT contains(atp_error, '复位') AND NOT contains(atp_error, 'SB待机') AND NOT contains(atp_error, '常用制动') AND NOT contains(atp_error, '休眠') AND NOT contains(atp_error, '未知') AND NOT contains(atp_error, '无致命错误') AND NOT contains(atp_error, '一致性消息错误') AND NOT contains(atp_error, 'NVMEM故障') AND (regexp_full_match(data_time, '[0-9]{14}') AND try_strptime(data_time, '%Y%m%d%H%M%S') IS NOT NULL)) AND contains(atp_error, '当前ATP系统处于故') THEN left(data_time, 12) || '00' ELSE data_time END AS data_time,
       speed,
       level,
       mileage,
       braking,
       emergency_brake_speed,
       service_brake_speed,
       run_distance,
       direction,
       line_id,
       atp_error,
       balise_id,
       balise_mile,
       balise_type,
       balise_direction,
       balise_line_id,
       balise_bureau,
       balise_num,
       balise_station,
       balise_error,
       signal_id,
       signal_name,
       signal_station,
       signal_mile,
       signal_direction,
       signal_line_id,
       signal_longitude,
       signal_latitude,
       signal_error,
       next_signal_id,
       next_signal_name,
       next_signal_station,
       next_signal_mile,
       next_signal_direction,
       next_signal_line_id,
       next_signal_longitude,
       next_signal_latitude,
       driver_id,
       driver_name,
       driver_phone,
       driver_option,
       driver_validity,
       run_direction,
       uuid,
       temperature,
       road,
       weather,
       humidity
FROM (SELECT parts[1] AS atp_type,
       parts[2] AS train_id,
       parts[3] AS train_num,
       parts[4] AS bureau,
       parts[5] AS via_bureau,
       parts[6] AS cross_day,
       parts[7] AS head_driver_id,
       parts[8] AS data_time,
       parts[9] AS speed,
       parts[10] AS level,
       parts[11] AS mileage,
       parts[12] AS braking,
       parts[13] AS emergency_brake_speed,
       parts[14] AS service_brake_speed,
       parts[15] AS run_distance,
       parts[16] AS direction,
       parts[17] AS line_id,
       parts[18] AS atp_error,
       parts[19] AS balise_id,
       parts[20] AS balise_mile,
       parts[21] AS balise_type,
       parts[22] AS balise_direction,
       parts[23] AS balise_line_id,
       parts[24] AS balise_bureau,
       parts[25] AS balise_num,
       parts[26] AS balise_station,
       parts[27] AS balise_error,
       parts[28] AS signal_id,
       parts[29] AS signal_name,
       parts[30] AS signal_station,
       parts[31] AS signal_mile,
       parts[32] AS signal_direction,
       parts[33] AS signal_line_id,
       parts[34] AS signal_longitude,
       parts[35] AS signal_latitude,
       parts[36] AS signal_error,
       parts[37] AS next_signal_id,
       parts[38] AS next_signal_name,
       parts[39] AS next_signal_station,
       parts[40] AS next_signal_mile,
       parts[41] AS next_signal_direction,
       parts[42] AS next_signal_line_id,
       parts[43] AS next_signal_longitude,
       parts[44] AS next_signal_latitude,
       parts[45] AS driver_id,
       parts[46] AS driver_name,
       parts[47] AS driver_phone,
       parts[48] AS driver_option,
       parts[49] AS driver_validity,
       parts[50] AS run_direction,
       parts[51] AS uuid,
       parts[52] AS temperature,
       parts[53] AS road,
       parts[54] AS weather,
       parts[55] AS humidity
 FROM (SELECT string_split(line, '|') AS parts FROM log_lines) WHERE len(parts) >= 55)
WHERE (starts_with(atp_type, '300T') AND NOT contains(atp_error, '复位') AND NOT contains(atp_error, 'SB待机') AND NOT contains(atp_error, '常用制动') AND NOT contains(atp_error, '休眠') AND NOT contains(atp_error, '未知') AND NOT contains(atp_error, '无致命错误') AND NOT contains(atp_error, '一致性消息错误') AND NOT contains(atp_error, 'NVMEM故障') AND (regexp_full_match(data_time, '[0-9]{14}') AND try_strptime(data_time, '%Y%m%d%H%M%S') IS NOT NULL))
   OR (starts_with(atp_type, '300S') AND NOT contains(atp_error, '休眠') AND NOT (contains(level, 'CTCS-3') AND (contains(atp_error, 'SB') OR contains(atp_error, '备系'))))
   OR (atp_type = '300H' AND NOT contains(atp_error, '休眠'))
   OR (atp_type = '200H' AND NOT contains(atp_error, '休眠') AND NOT contains(atp_error, 'VC2'))
   OR (NOT starts_with(atp_type, '300T') AND NOT starts_with(atp_type, '300S') AND NOT contains(atp_type, 'H'))
)
SELECT bureau,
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
FROM (SELECT bureau, atp_error, CASE WHEN contains(atp_error, '车载主机') THEN 1 WHEN contains(atp_error, '无线传输单元') THEN 2 WHEN contains(atp_error, '应答器信息接收单元') THEN 3 WHEN contains(atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(atp_error, '测速测距单元') THEN 5 WHEN contains(atp_error, '人机交互接口单元') THEN 6 WHEN contains(atp_error, '列车接口单元') THEN 7 WHEN contains(atp_error, '司法记录单元') THEN 8 END AS cat FROM cleansed)
GROUP BY bureau
