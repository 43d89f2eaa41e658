"""The attendance queries in DuckDB SQL, over a view named ``kiosk_requests``."""

# ``created``, ``ended``, ``removed`` and ``seq`` are request sequence numbers in event-time order.
_STATE_CTES = """
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS seq
    FROM (SELECT DISTINCT ON (request_id) * FROM kiosk_requests)
),
deletes AS (FROM requests WHERE request_type = 'delete'),
claims AS (
    SELECT request_id AS user_id, user_name, email, requested_at AS created_at, seq AS created,
           (SELECT min(seq) FROM deletes d WHERE d.user_id = r.request_id AND d.seq > r.seq) AS ended
    FROM requests r
    WHERE request_type = 'register' AND user_name IS NOT NULL AND email IS NOT NULL
),
linked AS (
    SELECT *, created = min(created) OVER (PARTITION BY email) AS is_first,
           (SELECT min(created) FROM claims later WHERE later.email = c.email AND later.created > c.ended) AS successor
    FROM claims c
),
accounts AS (
    FROM linked WHERE is_first
    UNION ALL
    SELECT linked.* FROM accounts JOIN linked ON linked.created = accounts.successor
),
logs AS (
    SELECT *, (SELECT min(seq) FROM deletes d WHERE d.user_id = r.user_id AND d.seq > r.seq) AS removed
    FROM requests r
    WHERE request_type = 'log' AND coalesce(log_type IN ('IN', 'OUT'), true)
),
samples AS (
    SELECT request_id, seq, a.user_name AS label, image,
           (SELECT min(ended) FROM accounts n WHERE n.user_name = a.user_name AND n.ended > r.seq) AS removed
    FROM requests r JOIN accounts a ON a.user_id = r.user_id AND created < seq AND coalesce(seq < ended, true)
    WHERE request_type = 'enrol' AND octet_length(image) = 64
)
"""

ATTENDANCE_REGISTER_USERS = f"""
{_STATE_CTES}
SELECT request_id, user_name, email,
       CASE WHEN user_name IS NULL OR email IS NULL THEN 'missing_field'
            WHEN user_no IS NULL THEN 'email_taken' ELSE 'accepted' END AS outcome, user_no
FROM requests
LEFT JOIN (SELECT created AS seq, row_number() OVER (ORDER BY created) AS user_no FROM accounts) USING (seq)
WHERE request_type = 'register'
"""

ATTENDANCE_ENROL_FACES = f"""
{_STATE_CTES}
SELECT request_id, label, row_number() OVER (PARTITION BY label ORDER BY seq) - 1 AS sample_no,
       lower(hex(image)) AS image_hex
FROM samples
WHERE removed IS NULL
"""

ATTENDANCE_RESOLVE_SCANS = f"""
{_STATE_CTES},
matches AS (
    SELECT request_id, face_no::INT AS face_no, user_id, user_name
    FROM (SELECT request_id, seq, unnest(faces) AS face, generate_subscripts(faces, 1) AS face_no FROM requests)
    JOIN accounts ON user_name = face.name AND created < seq AND coalesce(seq < ended, true)
    WHERE face.prob >= 0.85 AND NOT isnan(face.prob) AND face.name <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY face_no, user_id) = 1
)
SELECT request_id, CASE WHEN face_no IS NULL THEN 'unrecognized' ELSE 'recognized' END AS status,
       face_no, matches.user_id, matches.user_name
FROM requests LEFT JOIN matches USING (request_id)
WHERE request_type = 'scan'
"""

ATTENDANCE_LOG = f"{_STATE_CTES} SELECT request_id AS log_id, user_id, log_type, requested_at AS logged_at FROM logs"

ATTENDANCE_LOG_VIOLATIONS = """
SELECT DISTINCT request_id, requested_at, user_id, log_type
FROM kiosk_requests
WHERE request_type = 'log' AND log_type NOT IN ('IN', 'OUT')
"""

ATTENDANCE_DELETE_USERS = f"""
{_STATE_CTES}
SELECT request_id, user_id, EXISTS (FROM accounts WHERE ended = d.seq) AS user_found,
       (SELECT count(*) FROM logs WHERE removed = d.seq) AS logs_removed,
       (SELECT count(*) FROM samples WHERE removed = d.seq) AS samples_removed
FROM deletes d
"""

ATTENDANCE_HISTORY = f"""
{_STATE_CTES}
SELECT request_id AS log_id, user_id, accounts.user_name,
       CASE WHEN log_type = 'IN' THEN 'Clock In' ELSE 'Clock Out' END AS clock_label,
       requested_at::DATE AS log_date, strftime(requested_at, '%H:%M:%S') AS log_time,
       row_number() OVER (ORDER BY seq DESC) AS position
FROM logs JOIN accounts USING (user_id)
WHERE removed IS NULL AND ended IS NULL
"""

CURRENT_USERS = f"{_STATE_CTES} SELECT user_id, user_name, email, created_at FROM accounts WHERE ended IS NULL"

ATTENDANCE_PROFILES = f"""
{_STATE_CTES}
SELECT user_id, user_name, email, created_at,
       EXISTS (FROM samples WHERE label = user_name AND removed IS NULL) AS has_face_data
FROM accounts
WHERE ended IS NULL
"""
