-- Smoothed weekly profile over all readings (the filled grid, smoothed and rounded).
SELECT * FROM ({profile_smooth})
