SELECT pkg,
       count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'install') AS installs,
       count(DISTINCT aid) FILTER (kind = 'show') AS show_users,
       count(DISTINCT aid) FILTER (kind = 'click') AS click_users,
       count(DISTINCT aid) FILTER (kind = 'install') AS install_users,
       coalesce(pkg IN (SELECT pkg FROM advertised), false) AS is_offer
FROM ad_events
GROUP BY pkg
