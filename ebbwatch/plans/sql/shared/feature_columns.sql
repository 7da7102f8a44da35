-- The 23 features in table order.
total_events, total_sessions, active_days, tenure_days, days_since_last_activity,
avg_events_per_session, total_songs, total_listen_time, avg_song_length, unique_artists,
unique_songs, thumbs_up_count, thumbs_down_count, add_to_playlist_count, add_friend_count,
logout_count, help_page_views, error_rate, is_paid, paid_ratio, events_last_7d, events_last_30d,
songs_last_30d
