SELECT 'uniform' AS kind, * FROM ({gap_histogram_uniform}) AS u
UNION ALL
SELECT 'edges' AS kind, * FROM ({gap_histogram_edges}) AS e
