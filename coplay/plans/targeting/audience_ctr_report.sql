SELECT pkg, successes.n / attempts.n AS ctr
FROM offers
JOIN (SELECT pkg, count(*) AS n FROM ad_shows
      WHERE aid IN (SELECT aid FROM waves WHERE wave = 200) GROUP BY pkg) attempts USING (pkg)
JOIN (SELECT pkg, count(*) AS n FROM ad_clicks
      WHERE aid IN (SELECT aid FROM waves WHERE wave = 200) GROUP BY pkg) successes USING (pkg)
