"""The chat queries in DuckDB SQL, over a view named ``conversations``."""

CHAT_MODERATE = r"""
SELECT conv_id, turn, message,
       regexp_matches(lower(message), 'politics|religion|election|god|president|vote|tion|eau') AS blocked,
       CASE WHEN blocked THEN '⚠️ That topic is restricted.' END AS refusal
FROM (SELECT *, regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS message FROM conversations)
WHERE role = 'user' AND message <> ''
"""
