WITH records AS (
  SELECT *, try_strptime(data_time, '%Y%m%d%H%M%S') AS at FROM telemetry WHERE regexp_full_match(data_time, '[0-9]{14}')
), ranked AS (
  SELECT a.em_id, r.*, row_number() OVER (PARTITION BY a.em_id ORDER BY r.at DESC, r.uuid DESC, r.speed DESC, r.level DESC,
    r.mileage DESC, r.bureau DESC, r.driver_id DESC, r.atp_error DESC) AS place
  FROM alarm_feed a JOIN records r ON r.train_id = a.train_id AND r.at <= a.alarm_time
  WHERE a.train_id <> ''
)
SELECT a.em_id, a.train_id, a.alarm_time, a.alarm_text, r.data_time, r.uuid, r.speed, r.level, r.mileage, r.bureau, r.driver_id,
  r.atp_error
FROM alarm_feed a LEFT JOIN ranked r ON r.em_id = a.em_id AND r.place = 1
