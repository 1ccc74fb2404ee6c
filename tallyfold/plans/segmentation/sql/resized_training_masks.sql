-- uses: segmentation_training_samples
SELECT file_name, 8 AS height, 8 AS width,
       string_agg(string_split(s.mask, ' ')[y * s.height // 8 * s.width + x * s.width // 8 + 1], ' ' ORDER BY y,
              x) AS mask
FROM segmentation_training_samples s, range(8) ys(y), range(8) xs(x)
GROUP BY file_name
