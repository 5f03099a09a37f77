-- ATP faults per bureau, declared in SQL over the registered view `telemetry`.
-- A category counts a row only when the fault text equals its keyword exactly.
SELECT bureau,
       count(*) AS data_all,
       sum(indicator(atp_error <> '')) AS all_error,
       sum(indicator(atp_error = '车载主机')) AS main,
       sum(indicator(atp_error = '无线传输单元')) AS wifi,
       sum(indicator(atp_error = '应答器信息接收单元')) AS balise,
       sum(indicator(atp_error = '轨道电路信息读取器')) AS tcr,
       sum(indicator(atp_error = '测速测距单元')) AS speed,
       sum(indicator(atp_error = '人机交互接口单元')) AS dmi,
       sum(indicator(atp_error = '列车接口单元')) AS tiu,
       sum(indicator(atp_error = '司法记录单元')) AS jru
FROM telemetry
GROUP BY bureau
