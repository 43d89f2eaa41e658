"""The gesture queries that need no trained model, in DuckDB SQL over a view named ``hand_frames``."""

_FRAME_CTES = """
WITH RECURSIVE frames AS (
    SELECT frame_id, camera_id, captured_at, gesture, key_press,
           row_number() OVER (PARTITION BY camera_id ORDER BY captured_at, frame_id) AS place,
           flatten([[point.x, point.y, point.z] FOR point IN landmarks]) AS hand,
           coalesce(len(hand) = 63 AND len([value FOR value IN hand IF NOT isnan(value)]) = 63, false) AS has_hand,
           CASE WHEN len(scores) = 8 AND len([score FOR score IN scores IF NOT isnan(score)]) = 8
                THEN ['12', 'at', 'friend', 'go', 'i', 'my', 'school', 'you'][list_position(scores, list_max(scores))]
           END AS predicted
    FROM (SELECT DISTINCT ON (frame_id) * FROM hand_frames)
)
"""

GESTURE_WINDOWS = f"""
{_FRAME_CTES}
SELECT frame_id, camera_id, first(frame_id) OVER recent AS first_frame_id, list(hand) OVER recent AS sequence
FROM frames
WINDOW recent AS (PARTITION BY camera_id ORDER BY place ROWS 29 PRECEDING)
QUALIFY count(*) FILTER (has_hand) OVER recent = 30
"""

GESTURE_CLIPS = f"""
{_FRAME_CTES},
starts AS (
    SELECT *, list(hand) OVER next AS sequence, count(*) FILTER (has_hand) OVER next = 30 AS is_complete,
           coalesce(min(place) FILTER (NOT has_hand) OVER next, place + 30) AS closed
    FROM frames
    WINDOW next AS (PARTITION BY camera_id ORDER BY place ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
    QUALIFY key_press = 'start'
),
opened AS (
    SELECT camera_id, min(place) AS place FROM starts GROUP BY camera_id
    UNION ALL
    SELECT own.camera_id, min(later.place)
    FROM opened JOIN starts own USING (camera_id, place)
    JOIN starts later ON later.camera_id = own.camera_id AND later.place >= own.closed
    GROUP BY own.camera_id
)
SELECT frame_id AS clip_id, camera_id, gesture, captured_at AS started_at, sequence
FROM starts JOIN opened USING (camera_id, place)
WHERE is_complete AND gesture IS NOT NULL
"""

GESTURE_CLIPS_RECORD = f"""
SELECT * EXCLUDE (sequence), row_number() OVER (PARTITION BY gesture ORDER BY started_at, clip_id) - 1 AS sample_no,
       sequence
FROM ({GESTURE_CLIPS})
"""

GESTURE_CLIPS_SPLIT = f"""
SELECT clip_id, gesture, class_index, [(slot = class_index)::INT FOR slot IN range(classes)] AS one_hot,
       CASE WHEN draw <= (3 * clips + 9) // 10 THEN 'test' ELSE 'train' END AS data_split
FROM (
    SELECT clip_id, gesture, (dense_rank() OVER (ORDER BY gesture) - 1)::INT AS class_index,
           count(DISTINCT gesture) OVER () AS classes, count(*) OVER () AS clips,
           row_number() OVER (ORDER BY md5('42:' || clip_id), clip_id) AS draw
    FROM ({GESTURE_CLIPS})
)
"""

GESTURE_CONFUSION_MATRIX = f"""
{_FRAME_CTES},
counts AS (
    SELECT gesture, predicted, count(*) AS frames
    FROM frames WHERE gesture IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
),
labels AS (SELECT list_distinct(list(gesture) || list(predicted)) AS every FROM counts)
SELECT gesture, predicted, coalesce(frames, 0) AS frames
FROM (SELECT gesture, unnest(every) AS predicted FROM (SELECT unnest(every) AS gesture, every FROM labels))
LEFT JOIN counts USING (gesture, predicted)
"""

GESTURE_CLASS_REPORT = f"""
WITH matrix AS ({GESTURE_CONFUSION_MATRIX}),
classes AS (
    SELECT label, coalesce(correct / nullif(guesses, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support, correct
    FROM (
        SELECT gesture AS label, frames AS correct, sum(frames) OVER (PARTITION BY gesture)::BIGINT AS support,
               sum(frames) OVER (PARTITION BY predicted) AS guesses
        FROM matrix QUALIFY gesture = predicted
    )
)
SELECT *, (SELECT sum(correct) / sum(support) FROM classes) AS overall_accuracy
FROM (
    SELECT 'class' AS row_type, label, p AS "precision", r AS recall, f AS f1, support FROM classes
    UNION ALL
    SELECT 'macro avg', 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), sum(support)::BIGINT
    FROM classes
)
WHERE support IS NOT NULL
"""

_DEBOUNCE_CTES = f"""
{_FRAME_CTES},
held AS (
    SELECT frame_id, camera_id, captured_at, predicted AS word,
           row_number() OVER (PARTITION BY camera_id, predicted, run ORDER BY place) AS run_position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY place)
                  - row_number() OVER (PARTITION BY camera_id, predicted ORDER BY place) AS run
        FROM frames WHERE predicted IS NOT NULL
    )
    QUALIFY run_position > 1 AND run_position % 5 = 1
)
"""

GESTURE_DEBOUNCE = f"{_DEBOUNCE_CTES} SELECT * FROM held"

# The lists CTE has one row per camera and step: the word list after the step's word and before its key press.
_WORDS_AFTER_KEY_PRESS = "CASE lists.key_press WHEN 'flush' THEN [] WHEN 'undo' THEN lists.words[:-2] ELSE lists.words END"
_WORD_LIST_CTES = f"""
{_DEBOUNCE_CTES},
steps AS MATERIALIZED (
    SELECT camera_id, frame_id, word, key_press, row_number() OVER (PARTITION BY camera_id ORDER BY place) AS step
    FROM frames LEFT JOIN held USING (frame_id, camera_id)
    WHERE word IS NOT NULL OR key_press IN ('undo', 'flush')
),
lists AS (
    SELECT DISTINCT camera_id, 0::BIGINT AS step, NULL::BIGINT AS frame_id, NULL::VARCHAR AS key_press,
           []::VARCHAR[] AS words
    FROM frames
    UNION ALL
    SELECT steps.camera_id, steps.step, steps.frame_id, steps.key_press,
           CASE WHEN word IS NULL OR word = ({_WORDS_AFTER_KEY_PRESS})[-1] THEN {_WORDS_AFTER_KEY_PRESS} ELSE ({_WORDS_AFTER_KEY_PRESS}) || [word] END
    FROM lists JOIN steps ON steps.camera_id = lists.camera_id AND steps.step = lists.step + 1
)
"""

GESTURE_PHRASES = f"""
{_WORD_LIST_CTES}
SELECT frame_id, camera_id, coalesce(array_to_string(lists.words, ' '), '') AS words,
       concat('fix: ', array_to_string([word FOR word IN ['i', 'you', 'my', 'friend', 'go', 'school', 'at', '12']
                                        IF list_contains(lists.words, word)], ' ')) AS prompt
FROM lists
WHERE key_press = 'flush'
"""

GESTURE_LIVE_WORDS = f"""
{_WORD_LIST_CTES}
SELECT camera_id, len(pending) AS pending_words, coalesce(array_to_string(pending[-10:], ' '), '') AS shown_words
FROM (SELECT camera_id, arg_max({_WORDS_AFTER_KEY_PRESS}, step) AS pending FROM lists GROUP BY camera_id)
"""
