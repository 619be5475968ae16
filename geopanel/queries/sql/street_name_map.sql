SELECT concat_ws(' ', pdir, sname, stype, sdir) AS shortstreet, street AS full_stname
FROM street_altnames
GROUP BY ALL
