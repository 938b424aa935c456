-- Regular-season quarterback rows of 2005 to 2023.
SELECT * FROM player_weeks WHERE position = 'QB' AND season_type = 'REG' AND season BETWEEN 2005 AND 2023;
