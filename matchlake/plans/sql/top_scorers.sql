-- Top ten goal scorers per competition season.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY last_updated DESC NULLS LAST, match_date NULLS LAST, kick_off NULLS LAST,
               competition NULLS LAST, season NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
               home_score NULLS LAST, away_score NULLS LAST, match_week NULLS LAST,
               competition_stage NULLS LAST, stadium NULLS LAST, referee NULLS LAST,
               home_managers NULLS LAST, away_managers NULLS LAST, competition_id NULLS LAST,
               season_id NULLS LAST, source NULLS LAST) AS rn
    FROM matches) WHERE rn = 1), ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events),
g AS (SELECT l.competition_id, l.season_id, CAST(ev.player_id AS BIGINT) AS player_id, ev.player
      FROM ev JOIN latest l ON ev.match_id = l.match_id WHERE ev.shot_outcome = 'Goal' AND ev.player_id IS NOT NULL),
c AS (SELECT competition_id, season_id, player_id, count(*) AS goals, min(player) AS player FROM g GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY competition_id, season_id ORDER BY goals DESC, player_id) AS rank FROM c)
SELECT competition_id, season_id, CAST(rank AS INTEGER) AS rank, player_id, player, goals FROM r WHERE rank <= 10
