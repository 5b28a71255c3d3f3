SELECT pkg, successes.n / attempts.n AS cvr
FROM offers
JOIN (SELECT pkg, count(*) AS n FROM ad_clicks GROUP BY pkg) attempts USING (pkg)
JOIN (SELECT pkg, count(*) AS n FROM ad_installs GROUP BY pkg) successes USING (pkg)
