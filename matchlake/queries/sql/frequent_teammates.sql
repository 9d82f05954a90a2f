WITH
-- include: teammates
SELECT * EXCLUDE (matches), wins / sides AS win_rate FROM teammates
