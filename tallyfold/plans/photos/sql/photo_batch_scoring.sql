-- uses: photo_preprocessing
WITH logits AS (
    SELECT photo_id, k, sum([red, green, blue][c + 1] * (((144 * c + 12 * y + x) * (k + 2)) % 11 - 5) / 100) AS z
    FROM photo_preprocessing, range(3) colours(c), range(3) classes(k)
    GROUP BY ALL
), photos AS (
    SELECT photo_id, list(exp(z) ORDER BY k) AS e, first(k ORDER BY z DESC, k)::INT AS prediction FROM logits
    GROUP BY ALL
)
SELECT photo_id, e[1] / list_sum(e) AS p0, e[2] / list_sum(e) AS p1, e[3] / list_sum(e) AS p2, prediction FROM photos
