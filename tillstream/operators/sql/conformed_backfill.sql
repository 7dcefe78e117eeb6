SELECT * FROM valid_backfill
