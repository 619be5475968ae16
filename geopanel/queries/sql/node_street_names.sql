-- uses: named_nodes
SELECT nodeid, len(names) AS name_count,
       coalesce(list_aggregate(list_sort(names), 'string_agg', '|'), '') AS streets, x, y
FROM named_nodes
