-- The product ids that are not merchandise, with their clusters.
SELECT unnest(codes) AS code, generate_subscripts(codes, 1) + 7 AS cluster_id
FROM (SELECT ['ADJUST', 'ADJUST2', 'BANK CHARGES', 'C2', 'CRUK', 'D', 'DOT', 'M', 'PADS', 'POST', 'SP1002',
              'TEST001', 'TEST002'] AS codes)
