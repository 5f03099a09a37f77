WITH records AS (
  SELECT row_number() OVER () AS record, train_id, epoch(try_strptime(data_time, '%Y%m%d%H%M%S'))::bigint AS second,
    CASE WHEN contains(atp_error, '车载主机') THEN 'atp:main' WHEN contains(atp_error, '无线传输单元') THEN 'atp:wifi'
      WHEN contains(atp_error, '应答器信息接收单元') THEN 'atp:balise' WHEN contains(atp_error, '轨道电路信息读取器') THEN 'atp:tcr'
      WHEN contains(atp_error, '测速测距单元') THEN 'atp:speed' WHEN contains(atp_error, '人机交互接口单元') THEN 'atp:dmi'
      WHEN contains(atp_error, '列车接口单元') THEN 'atp:tiu' WHEN contains(atp_error, '司法记录单元') THEN 'atp:jru' END AS atp,
    CASE WHEN contains(balise_error, '应答器') THEN 'balise:balise' WHEN contains(balise_error, '道岔') THEN 'balise:switch'
      WHEN contains(balise_error, '转辙机') THEN 'balise:switch_machine' WHEN contains(balise_error, '轨道电路') THEN 'balise:track_circuit' END AS balise,
    CASE WHEN contains(signal_error, '电源') THEN 'signal:power' WHEN contains(signal_error, '灯泡') THEN 'signal:bulb'
      WHEN contains(signal_error, '开灯继电器') THEN 'signal:relay' WHEN contains(signal_error, '信号机接口电路') THEN 'signal:interface_circuit' END AS signal
  FROM telemetry
  WHERE train_id <> '' AND regexp_full_match(data_time, '[0-9]{14}') AND try_strptime(data_time, '%Y%m%d%H%M%S') IS NOT NULL
), happened AS (
  SELECT train_id, second, unnest([atp, balise, signal]) AS kind FROM records
), precursors AS (
  SELECT unnest(['atp:main', 'atp:wifi', 'atp:balise', 'atp:tcr', 'atp:speed', 'atp:dmi', 'atp:tiu', 'atp:jru', 'balise:balise',
    'balise:switch', 'balise:switch_machine', 'balise:track_circuit', 'signal:power', 'signal:bulb', 'signal:relay',
    'signal:interface_circuit']) AS precursor
), preceded AS (
  SELECT DISTINCT record, r.atp, h.kind AS precursor
  FROM records r JOIN happened h ON h.train_id = r.train_id AND h.second BETWEEN r.second - 3600 AND r.second - 1 AND h.kind IS NOT NULL
), counts AS (
  SELECT p.precursor, f.precursor AS fault, (SELECT count(*) FROM records WHERE atp = f.precursor) AS faults,
    (SELECT count(*) FROM preceded q WHERE q.precursor = p.precursor AND atp = f.precursor) AS preceded,
    (SELECT count(*) FROM preceded q WHERE q.precursor = p.precursor) / nullif((SELECT count(*) FROM records), 0) AS usual_share
  FROM precursors p, precursors f WHERE f.precursor LIKE 'atp:%'
)
SELECT *, (preceded / nullif(faults, 0)) / nullif(usual_share, 0) AS lift FROM counts
