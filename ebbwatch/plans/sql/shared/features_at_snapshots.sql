-- The features of each user of events at each of snapshots.
SELECT snapshot_ts, user_id,
    count(*) AS total_events,
    count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT floor(ts / 86400000)) AS active_days,
    (max(ts) - min(ts)) // 86400000 AS tenure_days,
    (snapshot_ts - max(ts)) // 86400000 AS days_since_last_activity,
    coalesce(count(*) / nullif(count(DISTINCT session_id), 0), 0) AS avg_events_per_session,
    count(song) FILTER (page = 'NextSong') AS total_songs,
    coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS total_listen_time,
    coalesce(avg(length) FILTER (page = 'NextSong'), 0) AS avg_song_length,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS unique_artists,
    count(DISTINCT song) FILTER (page = 'NextSong') AS unique_songs,
    count(*) FILTER (page = 'ThumbsUp') AS thumbs_up_count,
    count(*) FILTER (page = 'ThumbsDown') AS thumbs_down_count,
    count(*) FILTER (page = 'AddToPlaylist') AS add_to_playlist_count,
    count(*) FILTER (page = 'AddFriend') AS add_friend_count,
    count(*) FILTER (page = 'Logout') AS logout_count,
    count(*) FILTER (page = 'Help') AS help_page_views,
    avg((status IS DISTINCT FROM 200)::INT) AS error_rate,
    max((level = 'paid')::INT) AS is_paid,
    avg((level = 'paid')::INT) AS paid_ratio,
    count(*) FILTER (snapshot_ts - ts <= 604800000) AS events_last_7d,
    count(*) FILTER (snapshot_ts - ts <= 2592000000) AS events_last_30d,
    count(*) FILTER (snapshot_ts - ts <= 2592000000 AND page = 'NextSong') AS songs_last_30d
FROM events JOIN (SELECT DISTINCT snapshot_ts FROM snapshots) ON ts <= snapshot_ts
GROUP BY snapshot_ts, user_id
