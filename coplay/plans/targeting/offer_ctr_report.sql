SELECT pkg, successes.n / attempts.n AS ctr
FROM offers
JOIN (SELECT pkg, count(*) AS n FROM ad_shows GROUP BY pkg) attempts USING (pkg)
JOIN (SELECT pkg, count(*) AS n FROM ad_clicks GROUP BY pkg) successes USING (pkg)
