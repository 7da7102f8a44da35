-- The keyed rows of raw, stripped and filled.
SELECT * REPLACE (
    {{stripped_user_id}} AS user_id,
    coalesce(level, 'free') AS level,
    coalesce(gender, 'unknown') AS gender,
    coalesce(last_auth, 'Logged Out') AS last_auth,
    coalesce(page, 'unknown') AS page,
    CASE WHEN NOT isnan(length) THEN length END AS length)
FROM raw
WHERE {{stripped_user_id}} <> ''
