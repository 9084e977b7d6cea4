SELECT * FROM sector_days
