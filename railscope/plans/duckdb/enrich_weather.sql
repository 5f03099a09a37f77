-- Telemetry with weather and humidity from the latest answer at the next signal's location.
WITH places AS (
SELECT longitude, latitude,
       CASE WHEN c = '' THEN ''
            WHEN contains(c, '雨') THEN '雨' WHEN contains(c, '雪') THEN '雪' WHEN contains(c, '冰雹') THEN '冰雹'
            WHEN contains(c, '浮尘') THEN '浮尘' WHEN contains(c, '扬沙') THEN '扬沙'
            WHEN contains(w, '风') THEN '风' ELSE '晴' END AS weather,
       h AS humidity
FROM (SELECT longitude, latitude,
             coalesce(json_extract_string(b, '$.HeWeather6[0].now.cond_txt'), '') AS c,
             coalesce(json_extract_string(b, '$.HeWeather6[0].now.wind_dir'), '') AS w,
             coalesce(json_extract_string(b, '$.HeWeather6[0].now.hum'), '') AS h
      FROM (SELECT longitude, latitude, CASE WHEN body IS NOT NULL AND body <> '' AND json_valid(body) THEN body END AS b FROM (SELECT longitude, latitude, body FROM (SELECT longitude, latitude, body, row_number() OVER (PARTITION BY longitude, latitude ORDER BY fetched_at DESC, obs_id DESC) AS rn FROM weather_responses) WHERE rn = 1)))
)
SELECT t.atp_type,
       t.train_id,
       t.train_num,
       t.bureau,
       t.via_bureau,
       t.cross_day,
       t.head_driver_id,
       t.data_time,
       t.speed,
       t.level,
       t.mileage,
       t.braking,
       t.emergency_brake_speed,
       t.service_brake_speed,
       t.run_distance,
       t.direction,
       t.line_id,
       t.atp_error,
       t.balise_id,
       t.balise_mile,
       t.balise_type,
       t.balise_direction,
       t.balise_line_id,
       t.balise_bureau,
       t.balise_num,
       t.balise_station,
       t.balise_error,
       t.signal_id,
       t.signal_name,
       t.signal_station,
       t.signal_mile,
       t.signal_direction,
       t.signal_line_id,
       t.signal_longitude,
       t.signal_latitude,
       t.signal_error,
       t.next_signal_id,
       t.next_signal_name,
       t.next_signal_station,
       t.next_signal_mile,
       t.next_signal_direction,
       t.next_signal_line_id,
       t.next_signal_longitude,
       t.next_signal_latitude,
       t.driver_id,
       t.driver_name,
       t.driver_phone,
       t.driver_option,
       t.driver_validity,
       t.run_direction,
       t.uuid,
       t.temperature,
       t.road,
       CASE WHEN p.longitude IS NOT NULL THEN p.weather ELSE t.weather END AS weather,
       CASE WHEN p.longitude IS NOT NULL THEN p.humidity ELSE t.humidity END AS humidity
FROM telemetry t LEFT JOIN places p
  ON t.next_signal_longitude = p.longitude AND t.next_signal_latitude = p.latitude
