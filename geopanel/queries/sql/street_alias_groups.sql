-- uses: street_name_map
WITH RECURSIVE reached(full_stname, other) AS (
    SELECT full_stname, full_stname FROM street_name_map WHERE full_stname IS NOT NULL
    UNION
    SELECT reached.full_stname, b.full_stname
    FROM reached
    JOIN street_name_map AS a ON a.full_stname = other AND trim(a.shortstreet, ' ') <> ''
    JOIN street_name_map AS b ON b.shortstreet = a.shortstreet AND b.full_stname IS NOT NULL)
SELECT full_stname, min(other) AS canonical_name, count(*) AS group_size FROM reached GROUP BY ALL
