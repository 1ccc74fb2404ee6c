-- uses: validation_pixels
SELECT true_class, predicted_class, count(head) AS n_pixels
FROM (SELECT a::INT AS true_class, b::INT AS predicted_class FROM range(12) truths(a), range(12) predictions(b))
LEFT JOIN (FROM validation_pixels WHERE head = 6) USING (true_class, predicted_class)
GROUP BY ALL
