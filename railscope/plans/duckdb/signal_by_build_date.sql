-- signal faults per value of signal_build looked up for signal_id.
WITH d AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM signal_build)
    WHERE len(parts) >= 2) WHERE rn = 1)
SELECT build_date,
       count(*) AS data_all,
       count(*) FILTER (WHERE signal_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS power,
       count(*) FILTER (WHERE cat = 2) AS bulb,
       count(*) FILTER (WHERE cat = 3) AS relay,
       count(*) FILTER (WHERE cat = 4) AS interface_circuit
FROM (SELECT coalesce(d.value, t.signal_id) AS build_date, t.signal_error, CASE WHEN contains(t.signal_error, '电源') THEN 1 WHEN contains(t.signal_error, '灯泡') THEN 2 WHEN contains(t.signal_error, '开灯继电器') THEN 3 WHEN contains(t.signal_error, '信号机接口电路') THEN 4 END AS cat
      FROM telemetry t LEFT JOIN d ON d.key = t.signal_id)
GROUP BY build_date
