-- uses: feature_edges, district_edges
-- Shapes that share a point: their edges touch, or a vertex of one lies in the other's area.
-- Edges are listed under each band of latitude that they reach, only to keep the joins short.
WITH edges AS (
    SELECT *, unnest(generate_series(
        floor(least(y1, y2) * 4096)::BIGINT, floor(greatest(y1, y2) * 4096)::BIGINT
    )) AS band
    FROM (
        SELECT layer, feature_id AS id, x1, y1, x2, y2 FROM feature_edges
        UNION ALL SELECT 'districts', arrondissement, x1, y1, x2, y2 FROM district_edges
    )
), touching AS (
    SELECT a.layer, a.id, b.layer AS other_layer, b.id AS other_id
    FROM edges a
    JOIN edges b USING (band)
    WHERE a.layer != b.layer
      AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND greatest(a.y1, a.y2) >= least(b.y1, b.y2)
      AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND greatest(a.x1, a.x2) >= least(b.x1, b.x2)
      AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
), enclosed AS (
    SELECT v.layer, v.id, e.layer AS other_layer, e.id AS other_id
    FROM (SELECT DISTINCT layer, id, x1 AS x, y1 AS y FROM edges) v
    JOIN edges e ON e.band = floor(v.y * 4096)::BIGINT
    WHERE v.layer != e.layer AND e.layer != 'cycle_lanes'
      AND v.y >= least(e.y1, e.y2) AND v.y < greatest(e.y1, e.y2)
      AND ((e.x2 - e.x1) * (v.y - e.y1) - (e.y2 - e.y1) * (v.x - e.x1)) * (e.y2 - e.y1) > 0
    GROUP BY v.layer, v.id, v.x, v.y, e.layer, e.id
    HAVING count(*) % 2 = 1
), found AS (
    SELECT * FROM touching UNION SELECT * FROM enclosed
)
SELECT * FROM found UNION SELECT other_layer, other_id, layer, id FROM found
