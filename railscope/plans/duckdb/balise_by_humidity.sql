-- balise faults per humidity band (integer parse).
SELECT humidity_band,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT CASE WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) >= 0 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 20 THEN 'hum:0~20' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 20 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 40 THEN 'hum:20~40' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 40 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 60 THEN 'hum:40~60' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 60 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 80 THEN 'hum:60~80' WHEN (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) > 80 AND (CASE WHEN regexp_full_match(humidity, '[+-]?[0-9]+') THEN coalesce(try_cast(humidity AS INTEGER), -1) ELSE -1 END) <= 100 THEN 'hum:80~100' ELSE 'hum:数据不合法' END AS humidity_band, balise_error, CASE WHEN contains(balise_error, '应答器') THEN 1 WHEN contains(balise_error, '道岔') THEN 2 WHEN contains(balise_error, '转辙机') THEN 3 WHEN contains(balise_error, '轨道电路') THEN 4 END AS cat FROM telemetry)
GROUP BY humidity_band
