-- How each user's plays spread over artists, and what followed their adverts.
WITH events AS ({{timed_events}}),
past AS MATERIALIZED ({{history}}),
shares AS (
    SELECT user_id, artist, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
        min(ts) >= min(snapshot_ts) - 30 * 86400000::BIGINT AS is_new
    FROM past WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY user_id, artist
),
taste AS (
    SELECT user_id, first(artist ORDER BY share DESC, artist) AS top_artist, max(share) AS top_share,
        exp(-sum(share * ln(share))) AS effective, count(*) FILTER (is_new) AS n_new
    FROM shares GROUP BY user_id
),
adverts AS (
    SELECT user_id, (
        SELECT bool_or(later.page = 'Upgrade') FROM past AS later
        WHERE later.user_id = advert.user_id AND later.ts - advert.ts BETWEEN 1 AND 30 * 60000
    ) AS upgraded
    FROM past AS advert WHERE page = 'Advert'
),
offers AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (upgraded) / n AS upgrades,
        count(*) FILTER (upgraded IS NULL) / n AS exits
    FROM adverts GROUP BY user_id
)
SELECT user_id, top_artist, coalesce(top_share, 0) AS top_artist_share,
    coalesce(effective, 0) AS effective_artists, coalesce(n_new, 0) AS new_artists_30d,
    coalesce(n, 0) AS adverts, coalesce(upgrades, 0) AS advert_upgrade_share,
    coalesce(exits, 0) AS advert_exit_share, churn
FROM (SELECT DISTINCT user_id, churn FROM past)
LEFT JOIN taste USING (user_id) LEFT JOIN offers USING (user_id)
