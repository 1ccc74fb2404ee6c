-- uses: gated_scores
WITH pixels AS (
    SELECT fold, file_name, y, x, list(score ORDER BY k) AS c
    FROM (SELECT fold, file_name, y, x, k, avg(score) AS score FROM gated_scores WHERE subset = 'test' GROUP BY ALL)
    GROUP BY ALL
)
SELECT fold, file_name, y, x, c[1] AS c0, c[2] AS c1, c[3] AS c2, c[4] AS c3, c[5] AS c4, c[6] AS c5, c[7] AS c6,
       c[8] AS c7, c[9] AS c8, c[10] AS c9, c[11] AS c10, c[12] AS c11
FROM pixels
