-- balise faults per temperature band (integer parse).
SELECT temperature_band,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT CASE WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) >= -30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= -10 THEN 'tem:-30~-10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > -10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 10 THEN 'tem:-10~10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 30 THEN 'tem:10~30' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 50 THEN 'tem:30~50' ELSE 'tem:数据不合法' END AS temperature_band, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry)
GROUP BY temperature_band
