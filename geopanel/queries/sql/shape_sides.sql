-- uses: shape_rings
SELECT shape, part, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
       x2 - x1 AS dx, y2 - y1 AS dy
FROM (SELECT shape, part, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM shape_rings)
