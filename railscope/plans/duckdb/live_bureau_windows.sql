WITH parsed AS (
  SELECT parts[4] AS bureau, parts[8] AS data_time, parts[18] AS atp_error, parts[24] AS balise_bureau, parts[27] AS balise_error
  FROM (SELECT string_split(line, '|') AS parts FROM log_lines)
  WHERE len(parts) >= 55 AND regexp_full_match(parts[8], '[0-9]{14}') AND try_strptime(parts[8], '%Y%m%d%H%M%S') IS NOT NULL
), faults AS (
  SELECT 'atp' AS family, data_time, bureau, atp_error AS error, ['车载主机', '无线传输单元', '应答器信息接收单元', '轨道电路信息读取器',
    '测速测距单元', '人机交互接口单元', '列车接口单元', '司法记录单元'] AS keywords FROM parsed
  UNION ALL SELECT 'balise', data_time, balise_bureau, balise_error, ['应答器', '道岔', '转辙机', '轨道电路'] FROM parsed
), counted AS (
  SELECT family, grain, left(data_time, length) AS period, bureau, error, list_position(list_transform(keywords, lambda k: contains(error, k)), true) AS category
  FROM faults, (VALUES ('day', 8), ('hour', 10), ('minute', 12)) grains(grain, length)
), metrics(family, metric, category) AS (
  VALUES ('atp', 'data_all', -1), ('atp', 'all_error', 0), ('atp', 'main', 1), ('atp', 'wifi', 2), ('atp', 'balise', 3), ('atp', 'tcr', 4),
    ('atp', 'speed', 5), ('atp', 'dmi', 6), ('atp', 'tiu', 7), ('atp', 'jru', 8), ('balise', 'data_all', -1), ('balise', 'all_error', 0),
    ('balise', 'balise', 1), ('balise', 'switch', 2), ('balise', 'switch_machine', 3), ('balise', 'track_circuit', 4)
)
SELECT c.family, grain, period, bureau, metric,
  count(*) FILTER (WHERE CASE m.category WHEN -1 THEN true WHEN 0 THEN error <> '' ELSE c.category = m.category END) AS value
FROM counted c JOIN metrics m ON m.family = c.family
GROUP BY ALL
