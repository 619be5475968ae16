-- uses: activity_panel
SELECT * FROM activity_panel
