-- signal faults per temperature band (integer parse).
SELECT temperature_band,
       count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
FROM (SELECT CASE WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) >= -30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= -10 THEN 'tem:-30~-10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > -10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 10 THEN 'tem:-10~10' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 10 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 30 THEN 'tem:10~30' WHEN (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) > 30 AND (CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN coalesce(try_cast(temperature AS INTEGER), -1) ELSE -1 END) <= 50 THEN 'tem:30~50' ELSE 'tem:数据不合法' END AS temperature_band, signal_error, CASE WHEN contains(signal_error, '电源') THEN 1 WHEN contains(signal_error, '灯泡') THEN 2 WHEN contains(signal_error, '开灯继电器') THEN 3 WHEN contains(signal_error, '信号机接口电路') THEN 4 END AS cat FROM telemetry)
GROUP BY temperature_band
