-- Match feed rows projected to the fifteen exported columns.
SELECT match_id, match_date, kick_off, competition, season, home_team, away_team, home_score, away_score, match_week, competition_stage, stadium, referee, home_managers, away_managers FROM matches
