SELECT DISTINCT session_id, channel, seq, event_type, if(channel = 'key_id', key_code, NULL) AS key_code,
       if(isfinite(time_interval), least(greatest(time_interval / 1000, 0), if(channel = 'mouse', 10, 1)), NULL)
           AS interval_scaled,
       if(channel = 'mouse' AND isfinite(abs_x), abs_x / 1200, NULL) AS x_scaled,
       if(channel = 'mouse' AND isfinite(abs_y), abs_y / 600, NULL) AS y_scaled,
       if(channel = 'mouse' AND isfinite(diff_x), least(greatest(diff_x, -256), 256) / 32, NULL) AS dx_scaled,
       if(channel = 'mouse' AND isfinite(diff_y), least(greatest(diff_y, -256), 256) / 32, NULL) AS dy_scaled
FROM ui_events
WHERE (channel = 'mouse' AND event_type IN (0, 1, 2))
   OR (channel = 'key_pw' AND event_type IN (0, 1))
   OR (channel = 'key_id' AND event_type IN (0, 1) AND ui_events.key_code BETWEEN 0 AND 2256)
