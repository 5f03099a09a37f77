-- atp faults per speed band (decimal parse).
SELECT speed_band,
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
FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'spe:0~100' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 100 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 200 THEN 'spe:100~200' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 200 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 300 THEN 'spe:200~300' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 300 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 350 THEN 'spe:300~350' ELSE 'spe:数据不合法' END AS speed_band, atp_error, CASE WHEN contains(atp_error, '车载主机') THEN 1 WHEN contains(atp_error, '无线传输单元') THEN 2 WHEN contains(atp_error, '应答器信息接收单元') THEN 3 WHEN contains(atp_error, '轨道电路信息读取器') THEN 4 WHEN contains(atp_error, '测速测距单元') THEN 5 WHEN contains(atp_error, '人机交互接口单元') THEN 6 WHEN contains(atp_error, '列车接口单元') THEN 7 WHEN contains(atp_error, '司法记录单元') THEN 8 END AS cat FROM telemetry)
GROUP BY speed_band
