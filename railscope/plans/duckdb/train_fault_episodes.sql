WITH records AS (
  SELECT train_id, data_time, atp_error, row_number() OVER train AS place,
    lag(atp_error) OVER train IS DISTINCT FROM atp_error AS starts
  FROM telemetry
  WHERE train_id <> '' AND regexp_full_match(data_time, '[0-9]{14}') AND try_strptime(data_time, '%Y%m%d%H%M%S') IS NOT NULL
  WINDOW train AS (PARTITION BY train_id ORDER BY data_time, uuid, atp_error)
), runs AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY train_id ORDER BY place) AS run FROM records
), episodes AS (
  SELECT train_id, run, any_value(atp_error) AS atp_error, min(data_time) AS started_at, max(data_time) AS ended_at,
    max(place) AS last_place, count(*) AS reports
  FROM runs WHERE atp_error <> '' GROUP BY train_id, run
)
SELECT e.train_id, row_number() OVER (PARTITION BY e.train_id ORDER BY e.run) AS episode_no, e.atp_error, started_at, ended_at,
  n.data_time AS cleared_at, reports
FROM episodes e LEFT JOIN runs n ON n.train_id = e.train_id AND n.place = e.last_place + 1
