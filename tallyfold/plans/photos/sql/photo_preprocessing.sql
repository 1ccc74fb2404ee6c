WITH cropped AS (
    SELECT photo_id, y::INT AS y, x::INT AS x,
           substr(hex(pixels), 6 * (((height - 12) // 2 + y) * width + (width - 12) // 2 + x) + 1, 6) AS bgr
    FROM face_photos, range(12) ys(y), range(12) xs(x)
    WHERE height >= 12 AND width >= 12 AND octet_length(pixels) = 3 * height::HUGEINT * width
)
SELECT photo_id, y, x,
       (('0x' || bgr[5:6])::INT / 255 - 0.485) / 0.229 AS red,
       (('0x' || bgr[3:4])::INT / 255 - 0.456) / 0.224 AS green,
       (('0x' || bgr[1:2])::INT / 255 - 0.406) / 0.225 AS blue
FROM cropped
