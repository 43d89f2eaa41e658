"""The game queries in DuckDB SQL, over a view named ``game_events``."""

_EVENTS = "(SELECT *, row_number() OVER (ORDER BY event_ts, event_id) AS seq FROM (SELECT DISTINCT * FROM game_events))"
_TRIM_PATTERN = r"'^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$'"
_LEVEL = (
    "CASE WHEN score >= 100 THEN 'Hard' WHEN score >= 50 THEN 'Medium' ELSE 'Easy' END"
)

_PRESENCE = f"""
SELECT *, lag(event_type) OVER (PARTITION BY name ORDER BY seq) AS previous
FROM (
    SELECT *, coalesce(lower(regexp_replace(player, {_TRIM_PATTERN}, '', 'g')), '') AS name
    FROM {_EVENTS} WHERE event_type IN ('login', 'disconnect')
)
"""

GAME_LOGINS = f"""
SELECT event_id, name,
       CASE WHEN name = '' THEN 'empty_name' WHEN previous = 'login' THEN 'name_in_use' ELSE 'accepted' END AS outcome
FROM ({_PRESENCE})
WHERE event_type = 'login'
"""

GAME_ACTIVE_ROSTER = f"""
SELECT name, max(event_ts) FILTER (event_type = 'login' AND previous IS DISTINCT FROM 'login') AS active_since
FROM ({_PRESENCE})
WHERE name <> ''
GROUP BY name
HAVING arg_max(event_type, seq) = 'login'
"""

_ROUND_ANSWERS = f"""
SELECT s.event_id AS round_id, s.player, s.event_ts AS started_at, a.event_id, a.seq,
       coalesce(s.next_ts < s.event_ts + INTERVAL 60 SECOND, false) AS cut_short,
       coalesce(lower(regexp_replace(a.guess, {_TRIM_PATTERN}, '', 'g')) = lower(a.word), false) AS correct
FROM (
    SELECT *, lead(seq) OVER by_player AS next_seq, lead(event_ts) OVER by_player AS next_ts
    FROM {_EVENTS} WHERE event_type = 'start' AND player IS NOT NULL
    WINDOW by_player AS (PARTITION BY player ORDER BY seq)
) s
LEFT JOIN (FROM {_EVENTS} WHERE event_type = 'answer') a
    ON a.player = s.player AND a.seq > s.seq AND a.seq < coalesce(s.next_seq, a.seq + 1)
    AND a.event_ts < s.event_ts + INTERVAL 60 SECOND
"""

GAME_RUNNING_SCORE = f"""
SELECT *, {_LEVEL} AS level
FROM (
    SELECT event_id, player, round_id, correct,
           10 * count(*) FILTER (correct) OVER (PARTITION BY round_id ORDER BY seq) AS score
    FROM ({_ROUND_ANSWERS}) WHERE event_id IS NOT NULL
)
"""

GAME_ROUNDS = f"""
SELECT round_id, player, started_at, count(event_id) AS answers, 10 * count(*) FILTER (correct) AS score,
       {_LEVEL} AS level, cut_short
FROM ({_ROUND_ANSWERS})
GROUP BY round_id, player, started_at, cut_short
"""

GAME_RECENT_RESULTS = f"""
SELECT player, row_number() OVER (PARTITION BY player ORDER BY started_at, round_id)::INT AS position, round_id,
       'Score: ' || score || ', Level reached: ' || level AS result
FROM (
    FROM ({GAME_ROUNDS}) WHERE NOT cut_short
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY started_at DESC, round_id DESC) <= 5
)
"""

ROOM_LEADERBOARD = f"""
SELECT *, row_number() OVER (PARTITION BY room ORDER BY score DESC, player) AS position
FROM (
    SELECT room, player, arg_max(CASE WHEN event_type = 'score' THEN coalesce(score, 0) ELSE 0 END, seq) AS score
    FROM {_EVENTS}
    WHERE event_type IN ('join', 'score', 'leave') AND room IS NOT NULL AND player IS NOT NULL
    GROUP BY room, player
    HAVING arg_max(event_type, seq) <> 'leave'
)
"""

ROOM_READY_CHECK = f"""
WITH lobby AS (
    FROM {_EVENTS}
    WHERE room IS NOT NULL AND (event_type = 'reset' OR event_type IN ('join', 'ready', 'leave') AND player IS NOT NULL)
),
seats AS (
    SELECT now.seq, arg_max(past.event_type, past.seq) FILTER (past.event_type IN ('join', 'leave')) AS presence,
           arg_max(past.event_type, past.seq) FILTER (past.event_type IN ('ready', 'leave')) AS readiness
    FROM lobby now JOIN lobby past ON past.room = now.room AND past.seq <= now.seq
    GROUP BY now.seq, past.player
),
sizes AS (
    SELECT seq, count(*) FILTER (presence = 'join') AS players, count(*) FILTER (readiness = 'ready') AS ready_players
    FROM seats GROUP BY seq
)
SELECT event_id, room, event_ts, CASE WHEN event_type = 'reset' THEN 'waiting' ELSE 'started' END AS status,
       players, ready_players
FROM lobby JOIN sizes USING (seq)
WHERE event_type = 'reset' OR players = ready_players AND players > 0
QUALIFY status <> lag(status, 1, 'waiting') OVER (PARTITION BY room ORDER BY seq)
"""
