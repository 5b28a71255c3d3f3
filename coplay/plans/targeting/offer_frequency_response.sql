WITH shows AS (
    SELECT *, row_number() OVER in_time AS nth, lead(ts) OVER in_time AS next_ts
    FROM (SELECT DISTINCT aid, pkg, ts FROM ad_shows JOIN advertised USING (pkg)
          WHERE aid IS NOT NULL AND ts IS NOT NULL)
    WINDOW in_time AS (PARTITION BY aid, pkg ORDER BY ts)
),
judged AS (
    SELECT s.pkg, nth, c.ts IS NOT NULL AND (next_ts IS NULL OR c.ts < next_ts) AS clicked
    FROM shows s ASOF LEFT JOIN ad_clicks c ON s.aid = c.aid AND s.pkg = c.pkg AND s.ts <= c.ts
)
SELECT pkg, CAST(least(nth, 10) AS INT) AS nth_show, count(*) AS shows,
       count(*) FILTER (clicked) AS clicked_shows, clicked_shows / count(*) AS click_share
FROM judged
GROUP BY pkg, nth_show
