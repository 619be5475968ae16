-- uses: placed_segments
SELECT row_id, eventid, segment_no, from_node, to_node, x, y FROM placed_segments WHERE eligible
