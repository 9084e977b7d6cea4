SELECT * EXCLUDE (loaded_at) FROM staged
