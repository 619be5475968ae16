-- uses: activity_panel
SELECT * FROM activity_panel WHERE permits > 0 OR cases_311 > 0
