-- All six balise time rollups.
SELECT 'day' AS grain, left(data_time, 8) AS period, CAST(NULL AS VARCHAR) AS balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT data_time, balise_bureau, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry WHERE length(data_time) >= 8)
GROUP BY left(data_time, 8)
UNION ALL
SELECT 'day' AS grain, left(data_time, 8) AS period, balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT data_time, balise_bureau, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry WHERE length(data_time) >= 8)
GROUP BY left(data_time, 8), balise_bureau
UNION ALL
SELECT 'hour' AS grain, left(data_time, 10) AS period, CAST(NULL AS VARCHAR) AS balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT data_time, balise_bureau, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry WHERE length(data_time) >= 10)
GROUP BY left(data_time, 10)
UNION ALL
SELECT 'hour' AS grain, left(data_time, 10) AS period, balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT data_time, balise_bureau, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry WHERE length(data_time) >= 10)
GROUP BY left(data_time, 10), balise_bureau
UNION ALL
SELECT 'minute' AS grain, left(data_time, 12) AS period, CAST(NULL AS VARCHAR) AS balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT data_time, balise_bureau, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry WHERE length(data_time) >= 12)
GROUP BY left(data_time, 12)
UNION ALL
SELECT 'minute' AS grain, left(data_time, 12) AS period, balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT data_time, balise_bureau, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry WHERE length(data_time) >= 12)
GROUP BY left(data_time, 12), balise_bureau
