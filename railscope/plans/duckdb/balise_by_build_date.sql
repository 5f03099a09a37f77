-- balise faults per value of balise_build looked up for balise_id.
WITH d AS (
  SELECT key, value FROM (
    SELECT parts[1] AS key, parts[2] AS value,
           row_number() OVER (PARTITION BY parts[1] ORDER BY path DESC, line_no DESC) AS rn
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS parts FROM balise_build)
    WHERE len(parts) >= 2) WHERE rn = 1)
SELECT build_date,
       count(*) AS data_all,
       count(*) FILTER (WHERE balise_error <> '') AS all_error,
       count(*) FILTER (WHERE cat = 1) AS balise,
       count(*) FILTER (WHERE cat = 2) AS switch,
       count(*) FILTER (WHERE cat = 3) AS switch_machine,
       count(*) FILTER (WHERE cat = 4) AS track_circuit
FROM (SELECT coalesce(d.value, t.balise_id) AS build_date, t.balise_error, CASE WHEN contains(t.balise_error, '应答器') THEN 1 WHEN contains(t.balise_error, '道岔') THEN 2 WHEN contains(t.balise_error, '转辙机') THEN 3 WHEN contains(t.balise_error, '轨道电路') THEN 4 END AS cat
      FROM telemetry t LEFT JOIN d ON d.key = t.balise_id)
GROUP BY build_date
