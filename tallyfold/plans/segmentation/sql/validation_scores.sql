-- The gated scores of the validation outputs, with the truth and the log-probability of each class.
-- uses: gated_scores, segmentation_training_samples
WITH truth AS (
    SELECT file_name, height, width, string_split(mask, ' ')::INT[] AS classes, presence
    FROM segmentation_training_samples
), cells AS (
    SELECT file_name, fold, head, k, y, x, gate, score, classes[y * width + x + 1] AS true_class,
           presence[k + 1]::INT AS is_present, score - max(score)
                  OVER (PARTITION BY file_name, fold, head, y, x) AS shifted
    FROM gated_scores JOIN truth USING (file_name, height, width)
    WHERE subset = 'val'
)
SELECT *, (k = true_class)::INT AS t, shifted - ln(sum(exp(shifted))
       OVER (PARTITION BY file_name, fold, head, y, x)) AS log_p
FROM cells
