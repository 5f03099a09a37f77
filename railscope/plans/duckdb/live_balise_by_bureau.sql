-- Final live totals of balise faults by bureau, over parsed, uncleansed landed lines.
WITH parsed AS (
  SELECT parts[1] AS atp_type, parts[2] AS train_id, parts[3] AS train_num, parts[4] AS bureau, parts[5] AS via_bureau, parts[6] AS cross_day, parts[7] AS head_driver_id, parts[8] AS data_time, parts[9] AS speed, parts[10] AS level, parts[11] AS mileage, parts[12] AS braking, parts[13] AS emergency_brake_speed, parts[14] AS service_brake_speed, parts[15] AS run_distance, parts[16] AS direction, parts[17] AS line_id, parts[18] AS atp_error, parts[19] AS balise_id, parts[20] AS balise_mile, parts[21] AS balise_type, parts[22] AS balise_direction, parts[23] AS balise_line_id, parts[24] AS balise_bureau, parts[25] AS balise_num, parts[26] AS balise_station, parts[27] AS balise_error, parts[28] AS signal_id, parts[29] AS signal_name, parts[30] AS signal_station, parts[31] AS signal_mile, parts[32] AS signal_direction, parts[33] AS signal_line_id, parts[34] AS signal_longitude, parts[35] AS signal_latitude, parts[36] AS signal_error, parts[37] AS next_signal_id, parts[38] AS next_signal_name, parts[39] AS next_signal_station, parts[40] AS next_signal_mile, parts[41] AS next_signal_direction, parts[42] AS next_signal_line_id, parts[43] AS next_signal_longitude, parts[44] AS next_signal_latitude, parts[45] AS driver_id, parts[46] AS driver_name, parts[47] AS driver_phone, parts[48] AS driver_option, parts[49] AS driver_validity, parts[50] AS run_direction, parts[51] AS uuid, parts[52] AS temperature, parts[53] AS road, parts[54] AS weather, parts[55] AS humidity
  FROM (SELECT string_split(line, '|') AS parts FROM log_lines) WHERE len(parts) >= 55)
SELECT balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT p.balise_bureau AS balise_bureau, p.balise_error AS balise_error, CASE WHEN contains(p.balise_error, '应答器') THEN 1 WHEN contains(p.balise_error, '道岔') THEN 2 WHEN contains(p.balise_error, '转辙机') THEN 3 WHEN contains(p.balise_error, '轨道电路') THEN 4 END AS cat
      FROM parsed p)
GROUP BY balise_bureau
