-- ATP faults per bureau, a category only when the text equals its keyword.
SELECT bureau,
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
FROM (SELECT bureau, atp_error, CASE WHEN atp_error = '车载主机' THEN 1 WHEN atp_error = '无线传输单元' THEN 2 WHEN atp_error = '应答器信息接收单元' THEN 3 WHEN atp_error = '轨道电路信息读取器' THEN 4 WHEN atp_error = '测速测距单元' THEN 5 WHEN atp_error = '人机交互接口单元' THEN 6 WHEN atp_error = '列车接口单元' THEN 7 WHEN atp_error = '司法记录单元' THEN 8 END AS cat FROM telemetry)
GROUP BY bureau
