-- uses: placed_segments
SELECT * FROM placed_segments WHERE eligible AND x IS NOT NULL
