SELECT * FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*'
