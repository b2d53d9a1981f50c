SELECT t.id AS team_id, name, (SELECT count(*) FROM accounts a WHERE a.team_id = t.id) AS members_released
FROM teams t
WHERE t.id IN (SELECT c.team_id FROM call_log c WHERE op = 'delete_team')
