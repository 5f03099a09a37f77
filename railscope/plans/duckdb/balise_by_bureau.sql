-- Balise faults per balise bureau.
SELECT balise_bureau,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT balise_bureau AS balise_bureau, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry)
GROUP BY balise_bureau
