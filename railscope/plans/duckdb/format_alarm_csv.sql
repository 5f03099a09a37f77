-- Alarm rows past mark 0 as comma-terminated lines; NULL is empty.
SELECT em_id,
       coalesce(CAST(em_id AS VARCHAR), '') || ',' || coalesce(train_id, '') || ',' ||
       coalesce(strftime(alarm_time, '%Y-%m-%d %H:%M:%S'), '') || ',' || coalesce(device, '') || ',' ||
       coalesce(CAST(severity AS VARCHAR), '') || ',' || coalesce(alarm_text, '') || ',' AS line
FROM alarm_feed WHERE em_id > 0
