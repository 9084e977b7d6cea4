SELECT * FROM sector_file
