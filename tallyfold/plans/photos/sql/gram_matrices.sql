-- uses: activation_values
SELECT photo_id, a.channel AS i, b.channel AS j, avg(a.v * b.v) AS gram
FROM activation_values a JOIN activation_values b USING (photo_id, spot)
WHERE a.channel <= b.channel
GROUP BY ALL
