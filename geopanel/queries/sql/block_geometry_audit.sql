-- uses: shape_sides, map_features
WITH crossing AS (
    SELECT DISTINCT shape, true AS crosses
    FROM shape_sides AS a JOIN shape_sides AS b USING (shape, part, ring_no)
    WHERE (a.dx * (b.y1 - a.y1) - a.dy * (b.x1 - a.x1))
        * (a.dx * (b.y2 - a.y1) - a.dy * (b.x2 - a.x1)) < 0
      AND (b.dx * (a.y1 - b.y1) - b.dy * (a.x1 - b.x1))
        * (b.dx * (a.y2 - b.y1) - b.dy * (a.x2 - b.x1)) < 0),
sizes AS (
    SELECT shape, sum(if(ring_no = 1, area, -area)) AS area, sum(length) AS length
    FROM (SELECT shape, ring_no, abs(sum(dx * (y1 + y2))) / 2 AS area,
                 sum(sqrt(dx * dx + dy * dy)) AS length
          FROM shape_sides GROUP BY shape, part, ring_no)
    GROUP BY shape),
uses AS (
    SELECT boro, block, count(*) AS key_rows, count(DISTINCT boro_cd) AS key_districts
    FROM tax_blocks GROUP BY ALL)
SELECT ord, CASE WHEN geometry IS NULL THEN 'missing' WHEN area IS NULL THEN 'unusable'
                 WHEN crosses THEN 'self_crossing' ELSE 'ok' END AS status,
       if(status = 'ok', area, NULL) AS area_sqft, if(status = 'ok', length, NULL) AS perimeter_ft,
       key_rows, key_districts
FROM map_features
LEFT JOIN sizes USING (shape) LEFT JOIN crossing USING (shape) LEFT JOIN uses USING (boro, block)
