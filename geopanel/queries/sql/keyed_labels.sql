SELECT nodeid AS node_text, trim(stname, ' ') AS shortstreet,
       if(regexp_full_match(nodeid, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          try_cast(nodeid AS decimal(38, 18)), NULL) AS node_number
FROM node_stnames
