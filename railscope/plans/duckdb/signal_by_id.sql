-- Signal faults per signal.
SELECT signal_id,
       count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
FROM (SELECT signal_id AS signal_id, signal_error, CASE WHEN contains(signal_error, '电源') THEN 1 WHEN contains(signal_error, '灯泡') THEN 2 WHEN contains(signal_error, '开灯继电器') THEN 3 WHEN contains(signal_error, '信号机接口电路') THEN 4 END AS cat FROM telemetry)
GROUP BY signal_id
