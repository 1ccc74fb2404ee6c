-- uses: listed_annotations
SELECT file_id, annotation_id, file_name, category_id, coalesce(category_name, 'None') AS category_name, pixel_value,
       if(counts IS NULL, NULL, coalesce(list_sum([counts[i] FOR i IN range(2, len(counts) + 1, 2)]),
              0))::BIGINT AS area
FROM listed_annotations
