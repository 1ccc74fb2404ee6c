-- One row per value of each usable feature map.
SELECT photo_id, n, (place // (n // 8))::INT AS channel, place % (n // 8) AS spot, v
FROM (
    SELECT photo_id, len(activations) AS n, generate_subscripts(activations, 1) - 1 AS place,
           unnest(activations)::DOUBLE AS v
    FROM photo_features
    WHERE len(activations) % 8 = 0 AND len([a FOR a IN activations IF isfinite(a)]) = len(activations)
)
