-- Every annotation with its image and category, where its document has them.
-- uses: readable_documents
SELECT a.file_id, a.item.id AS annotation_id, i.item.file_name AS file_name, a.item.category_id AS category_id,
       c.item.name AS category_name, c.place::INT AS pixel_value, a.item.segmentation.counts AS counts
FROM (SELECT file_id, unnest(annotations) AS item FROM readable_documents) a
LEFT JOIN (SELECT file_id, unnest(images) AS item FROM readable_documents) i
    ON i.file_id = a.file_id AND i.item.id = a.item.image_id
LEFT JOIN (SELECT file_id, unnest(categories) AS item, generate_subscripts(categories, 1) AS place
       FROM readable_documents) c
    ON c.file_id = a.file_id AND c.item.id = a.item.category_id
