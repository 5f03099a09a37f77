-- ATP faults per train build month, declared in SQL over the registered views
-- `telemetry` and `train_build_dictionary` (key, value; one row per key).
-- Counts are first taken per train, so the join sees one row per train.
-- A train without a dictionary line gets a NULL month (all such trains share
-- it); an empty month falls back to the train ID.  Categories match exactly.
WITH per_train AS (
  SELECT train_id,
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
  GROUP BY train_id
)
SELECT CASE WHEN d.key IS NULL THEN NULL
            WHEN d.value = '' THEN p.train_id
            ELSE d.value END AS build_date,
       sum(p.data_all) AS data_all,
       sum(p.all_error) AS all_error,
       sum(p.main) AS main,
       sum(p.wifi) AS wifi,
       sum(p.balise) AS balise,
       sum(p.tcr) AS tcr,
       sum(p.speed) AS speed,
       sum(p.dmi) AS dmi,
       sum(p.tiu) AS tiu,
       sum(p.jru) AS jru
FROM per_train p
LEFT JOIN train_build_dictionary d ON p.train_id = d.key
GROUP BY 1
