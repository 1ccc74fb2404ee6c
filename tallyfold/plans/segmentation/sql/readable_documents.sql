-- The uploads that are complete JSON objects, with their three lists.
SELECT file_id, unnest(from_json(if(json_valid(doc), doc, NULL), '{
    "images": [{"id": "BIGINT", "file_name": "VARCHAR", "height": "INT", "width": "INT"}],
    "categories": [{"id": "INT", "name": "VARCHAR"}],
    "annotations": [{"id": "BIGINT", "image_id": "BIGINT", "category_id": "INT",
           "segmentation": {"counts": ["BIGINT"]}}]
}'))
FROM annotation_files
WHERE json_type(if(json_valid(doc), doc, NULL)) = 'OBJECT'
