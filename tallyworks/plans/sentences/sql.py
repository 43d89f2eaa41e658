"""DuckDB SQL for encoding text pairs from a view named ``conversations``."""

TEXT_PAIRS_PREPARE = r"""
WITH pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, u.conv_id, u.turn,
           regexp_extract_all('fix: ' || u.text, '[^\s\v\x85\pZ]+') AS input,
           regexp_extract_all(a.text, '[^\s\v\x85\pZ]+') AS target
    FROM conversations u JOIN conversations a ON a.conv_id = u.conv_id AND a.turn = u.turn + 1
    WHERE u.role = 'user' AND a.role = 'assistant' AND u.text IS NOT NULL AND a.text IS NOT NULL
),
occurrences AS (
    SELECT pair, true AS is_input, unnest(input) AS token, generate_subscripts(input, 1) AS place FROM pairs
    UNION ALL
    SELECT pair, false, unnest(target), generate_subscripts(target, 1) FROM pairs
),
vocabulary AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS id FROM occurrences GROUP BY token)
SELECT conv_id, turn, list_resize(list(id ORDER BY place) FILTER (is_input), 64, 0) AS input_ids,
       list_resize(list(1) FILTER (is_input), 64, 0) AS attention_mask,
       list_resize(coalesce(list(id ORDER BY place) FILTER (NOT is_input), []), 64, 0) AS target_ids
FROM pairs JOIN occurrences USING (pair) JOIN vocabulary USING (token)
GROUP BY pair, conv_id, turn
"""
