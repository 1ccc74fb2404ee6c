-- One row per usable output, head, class and pixel: the logit times the presence of its class.
WITH usable AS (
    SELECT DISTINCT *
    FROM segmenter_outputs
    WHERE height > 0 AND width > 0 AND len(presence) = 12 AND len([p FOR p IN presence IF p BETWEEN 0 AND 1]) = 12
      AND len(logits) = 60 * height::HUGEINT * width AND len([z FOR z IN logits IF isfinite(z)]) = len(logits)
), cells AS (
    SELECT * EXCLUDE (logits), generate_subscripts(logits, 1) - 1 AS place, unnest(logits)::DOUBLE AS logit FROM usable
)
SELECT file_name, subset, fold, height, width, (place // (12 * height * width))::INT AS head,
       (place // (height * width) % 12)::INT AS k, (place // width % height)::INT AS y, (place % width)::INT AS x,
       presence[k + 1]::DOUBLE AS gate, logit * gate AS score
FROM cells
