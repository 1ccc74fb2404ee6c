-- uses: scaled_ui_events
WITH pieces AS (
    SELECT session_id, channel, coalesce(seq // 256, 0) AS piece, count(seq) AS n,
           string_agg(event_type, ' ' ORDER BY seq) AS types, string_agg(key_code, ' ' ORDER BY seq) AS codes,
           coalesce(sum(interval_scaled), 0) AS scaled_duration
    FROM (SELECT DISTINCT session_id, unnest(['mouse', 'key_id', 'key_pw']) AS channel FROM ui_events)
    LEFT JOIN scaled_ui_events USING (session_id, channel)
    GROUP BY ALL
), padded AS (
    SELECT *, sum(n) OVER own AS n_events, if(piece = max(piece) OVER own, '0', NULL) AS padding
    FROM pieces WINDOW own AS (PARTITION BY session_id, channel)
)
SELECT session_id, channel, piece, n_events::BIGINT AS n_events, concat_ws(' ', types, padding) AS event_types,
       if(channel = 'key_id', concat_ws(' ', codes, padding), NULL) AS key_codes, scaled_duration
FROM padded
