-- Fouls and cards per referee.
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
    FROM matches) WHERE rn = 1), ev AS (
  SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern,
         counter_press, nullif(foul_committed_card, 'NA') AS foul_committed_card, foul_committed_offensive,
         foul_committed_penalty, nullif(foul_committed_type, 'NA') AS foul_committed_type, foul_won_defensive,
         foul_won_penalty, nullif(pass_type, 'NA') AS pass_type, pass_goal_assist, pass_shot_assist,
         nullif(pass_outcome, 'NA') AS pass_outcome, pass_cross, nullif(position, 'NA') AS position, possession,
         possession_team, nullif(interception_outcome, 'NA') AS interception_outcome,
         nullif(shot_outcome, 'NA') AS shot_outcome
  FROM match_events),
m AS (SELECT match_id, referee FROM latest WHERE referee IS NOT NULL),
mc AS (SELECT referee, count(*) AS matches FROM m GROUP BY 1),
ec AS (SELECT m.referee, count(*) FILTER (WHERE ev."type" = 'Foul Committed') AS fouls,
              count(*) FILTER (WHERE ev.foul_committed_card IN ('Yellow Card', 'Second Yellow')) AS yellow_cards,
              count(*) FILTER (WHERE ev.foul_committed_card = 'Red Card') AS red_cards
       FROM ev JOIN m ON ev.match_id = m.match_id GROUP BY 1)
SELECT mc.referee, mc.matches, coalesce(fouls, 0) AS fouls, coalesce(yellow_cards, 0) AS yellow_cards,
       coalesce(red_cards, 0) AS red_cards, (coalesce(yellow_cards, 0) + coalesce(red_cards, 0)) / mc.matches AS cards_per_match
FROM mc LEFT JOIN ec ON mc.referee = ec.referee
