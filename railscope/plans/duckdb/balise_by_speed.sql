-- balise faults per speed band (decimal parse).
SELECT speed_band,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT CASE WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) >= 0 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 100 THEN 'spe:0~100' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 100 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 200 THEN 'spe:100~200' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 200 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 300 THEN 'spe:200~300' WHEN (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) > 300 AND (CASE WHEN try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) IS NULL OR isnan(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) OR isinf(try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN -1 ELSE try_cast(regexp_replace(speed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) <= 350 THEN 'spe:300~350' ELSE 'spe:数据不合法' END AS speed_band, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry)
GROUP BY speed_band
