-- uses: features
SELECT feature_id, layer, unnest([
    {'x1': path[i][1], 'y1': path[i][2], 'x2': path[i + 1][1], 'y2': path[i + 1][2]}
    FOR i IN range(1, len(path))
], recursive := true)
FROM (SELECT feature_id, layer, unnest(paths) AS path FROM features)
