-- Telemetry without noise records; 300T failure times floored to the minute.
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
FROM telemetry
WHERE (starts_with(atp_type, '300T') AND NOT contains(atp_error, '复位') AND NOT contains(atp_error, 'SB待机') AND NOT contains(atp_error, '常用制动') AND NOT contains(atp_error, '休眠') AND NOT contains(atp_error, '未知') AND NOT contains(atp_error, '无致命错误') AND NOT contains(atp_error, '一致性消息错误') AND NOT contains(atp_error, 'NVMEM故障') AND (regexp_full_match(data_time, '[0-9]{14}') AND try_strptime(data_time, '%Y%m%d%H%M%S') IS NOT NULL))
   OR (starts_with(atp_type, '300S') AND NOT contains(atp_error, '休眠') AND NOT (contains(level, 'CTCS-3') AND (contains(atp_error, 'SB') OR contains(atp_error, '备系'))))
   OR (atp_type = '300H' AND NOT contains(atp_error, '休眠'))
   OR (atp_type = '200H' AND NOT contains(atp_error, '休眠') AND NOT contains(atp_error, 'VC2'))
   OR (NOT starts_with(atp_type, '300T') AND NOT starts_with(atp_type, '300S') AND NOT contains(atp_type, 'H'))
