-- uses: readable_documents, listed_annotations
WITH latest AS (
    SELECT file_id, file_name, height, width
    FROM (SELECT file_id, unnest(images, recursive := true) FROM readable_documents)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_id DESC) = 1
), good AS (
    SELECT * FROM latest JOIN listed_annotations USING (file_id, file_name)
    WHERE pixel_value IS NOT NULL AND list_sum(counts) = height * width
), runs AS (
    SELECT *, (sum(run) OVER (PARTITION BY file_name, annotation_id ORDER BY turn))::BIGINT AS run_end
    FROM (SELECT file_name, annotation_id, pixel_value, unnest(counts) AS run, generate_subscripts(counts, 1) AS turn
           FROM good)
), covered AS (
    SELECT file_name, place, max(pixel_value) AS class_id
    FROM (SELECT file_name, pixel_value, unnest(range(run_end - run, run_end)) AS place FROM runs WHERE turn % 2 = 0)
    GROUP BY ALL
), masks AS (
    SELECT file_name, height, width, string_agg(coalesce(class_id, 0), ' ' ORDER BY place % height, place) AS mask
    FROM (SELECT *, unnest(range(height * width)) AS place FROM latest)
    LEFT JOIN covered USING (file_name, place)
    GROUP BY ALL
)
SELECT masks.*, array_to_string([if(k = 0 OR list_contains(slots, k), '1', '0') FOR k IN range(12)], '') AS presence
FROM masks LEFT JOIN (SELECT file_name, list(category_id + 1) AS slots FROM good GROUP BY ALL) USING (file_name)
