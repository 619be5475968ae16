-- uses: timed_cases
SELECT * FROM timed_cases WHERE row_id IS NOT NULL
