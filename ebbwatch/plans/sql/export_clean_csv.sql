-- The clean events after a trip through CSV, which only turns empty strings into nulls.
SELECT * REPLACE (
    nullif(page, '') AS page, nullif(level, '') AS level, nullif(gender, '') AS gender,
    nullif(last_auth, '') AS last_auth, nullif(song, '') AS song, nullif(artist, '') AS artist,
    nullif(user_agent, '') AS user_agent, nullif(experiment, '') AS experiment)
FROM ({{clean_events}})
