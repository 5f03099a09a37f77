-- ATP faults per build month by exact text; trains without a dictionary line share a NULL key.
WITH d AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, '|') AS parts FROM train_build)
    WHERE len(parts) >= 2) WHERE rn = 1)
SELECT build_date,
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
FROM (SELECT CASE WHEN d.key IS NULL THEN NULL WHEN d.value = '' THEN t.train_id ELSE d.value END AS build_date,
             t.atp_error, CASE WHEN t.atp_error = '车载主机' THEN 1 WHEN t.atp_error = '无线传输单元' THEN 2 WHEN t.atp_error = '应答器信息接收单元' THEN 3 WHEN t.atp_error = '轨道电路信息读取器' THEN 4 WHEN t.atp_error = '测速测距单元' THEN 5 WHEN t.atp_error = '人机交互接口单元' THEN 6 WHEN t.atp_error = '列车接口单元' THEN 7 WHEN t.atp_error = '司法记录单元' THEN 8 END AS cat
      FROM telemetry t LEFT JOIN d ON d.key = t.train_id)
GROUP BY build_date
