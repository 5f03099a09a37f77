-- Per driver: rows, operations, faults during operations with validity exactly 'false'.
SELECT driver_id,
       count(*) AS data_all,
       count(*) FILTER (WHERE driver_option <> '') AS option_all,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false') AS all_error,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 1) AS main,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 2) AS wifi,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 3) AS balise,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 4) AS tcr,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 5) AS speed,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 6) AS dmi,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 7) AS tiu,
       count(*) FILTER (WHERE driver_option <> '' AND atp_error <> '' AND driver_validity = 'false' AND cat = 8) AS jru
FROM (SELECT driver_id, driver_option, driver_validity, atp_error, CASE WHEN contains(atp_error, '车载主机') THEN 1 WHEN contains(atp_error, '无线传输单元') THEN 2 WHEN contains(atp_error, '应答器信息接收单元') THEN 3 WHEN contains(atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(atp_error, '测速测距单元') THEN 5 WHEN contains(atp_error, '人机交互接口单元') THEN 6 WHEN contains(atp_error, '列车接口单元') THEN 7 WHEN contains(atp_error, '司法记录单元') THEN 8 END AS cat FROM telemetry)
GROUP BY driver_id
