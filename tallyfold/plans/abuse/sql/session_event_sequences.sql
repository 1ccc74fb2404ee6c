-- uses: scaled_ui_events
SELECT session_id, channel, count(seq)::INT AS n_events, (count(seq) + 1)::INT AS usable_length,
       concat_ws(' ', string_agg(event_type, ' ' ORDER BY seq), '0') AS event_types,
       if(channel = 'key_id', concat_ws(' ', string_agg(key_code, ' ' ORDER BY seq), '0'), NULL) AS key_codes,
       coalesce(sum(interval_scaled), 0) AS scaled_duration
FROM (SELECT DISTINCT session_id, unnest(['mouse', 'key_id', 'key_pw']) AS channel FROM ui_events)
LEFT JOIN scaled_ui_events USING (session_id, channel)
GROUP BY session_id, channel
