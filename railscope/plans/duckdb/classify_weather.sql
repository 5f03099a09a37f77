-- Weather class and humidity of each stored answer; malformed bodies give ''.
SELECT obs_id,
       CASE WHEN c = '' THEN ''
            WHEN contains(c, '雨') THEN '雨' WHEN contains(c, '雪') THEN '雪' WHEN contains(c, '冰雹') THEN '冰雹'
            WHEN contains(c, '浮尘') THEN '浮尘' WHEN contains(c, '扬沙') THEN '扬沙'
            WHEN contains(w, '风') THEN '风' ELSE '晴' END AS weather,
       h AS humidity
FROM (SELECT obs_id,
             coalesce(json_extract_string(b, '$.HeWeather6[0].now.cond_txt'), '') AS c,
             coalesce(json_extract_string(b, '$.HeWeather6[0].now.wind_dir'), '') AS w,
             coalesce(json_extract_string(b, '$.HeWeather6[0].now.hum'), '') AS h
      FROM (SELECT obs_id, CASE WHEN body IS NOT NULL AND body <> '' AND json_valid(body) THEN body END AS b FROM weather_responses))
