-- Users per first plan, the ten most visited pages and the twenty most active users.
WITH events AS ({{clean_events}}),
firsts AS (
    SELECT level FROM events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY source = 'full', line_no) = 1),
counts AS (
    SELECT 'users_by_level' AS summary, level AS item, count(*) AS n FROM firsts GROUP BY level
    UNION ALL
    (SELECT 'top_pages', page, count(*) FROM events GROUP BY page ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL
    (SELECT 'top_users', user_id, count(*) FROM events GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 20))
SELECT summary, item, row_number() OVER (PARTITION BY summary ORDER BY n DESC, item)::INT AS place,
    n, if(summary = 'top_pages', 100 * n / sum(n) OVER (PARTITION BY summary), NULL) AS share_pct
FROM counts
