-- uses: style_content_distances
SELECT * RENAME (photo_a AS anchor_id, photo_b AS photo_id)
FROM style_content_distances
WHERE photo_a NOT IN (SELECT photo_b FROM style_content_distances)
