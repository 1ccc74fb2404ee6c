-- uses: scaled_ui_events
SELECT session_id, channel, count(*) AS n_events, max(seq) AS last_seq,
       last(event_type ORDER BY seq) AS last_event_type,
       max(seq) - min(seq) + 1 - count(*) AS n_missing, coalesce(sum(interval_scaled), 0) AS scaled_duration
FROM scaled_ui_events
GROUP BY ALL
