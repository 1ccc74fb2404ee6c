-- uses: activation_values
SELECT photo_id, channel, cbrt(avg(pow(greatest(v, 1e-6), 3))) AS pooled FROM activation_values GROUP BY ALL
