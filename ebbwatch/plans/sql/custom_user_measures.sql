-- The default measures over each user's history.
WITH events AS ({{timed_events}}),
folded AS (
    SELECT user_id, status, translate(regexp_replace(page, {{white_space}}, '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS page
    FROM ({{history}}))
SELECT user_id,
    count(*) FILTER (page = 'thumbsup') AS thumbs_up,
    count(*) FILTER (page = 'thumbsdown') AS thumbs_down,
    count(*) FILTER (page = 'addtoplaylist') AS playlist_adds,
    count(*) FILTER (page = 'addfriend') AS friend_adds,
    count(*) FILTER (page = 'advert') / count(*) AS advert_share,
    count(*) FILTER (status >= 400) / count(*) AS failure_share,
    bool_or(page = 'downgrade') AS ever_downgraded
FROM folded GROUP BY user_id
