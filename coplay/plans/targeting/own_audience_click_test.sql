WITH variant_rows AS (
    SELECT 'before' AS variant, 50 AS max_runs, *
    FROM typed_runs WHERE dt < (SELECT min(dt) FROM ad_shows)
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY variant, aid) AS n
    FROM variant_rows WHERE starts_with(gp, 'game_')
),
histories AS (
    SELECT variant, aid, pkgname, uptime, count(*) OVER (PARTITION BY variant, aid) AS m,
           row_number() OVER (PARTITION BY variant, aid ORDER BY uptime, pkgname) AS place
    FROM sized
    WHERE aid IS NOT NULL AND n >= 2 AND n < max_runs AND pkgname IS NOT NULL AND uptime IS NOT NULL
),
sums AS (
    SELECT x.variant, least(x.pkgname, y.pkgname) AS pkg1, greatest(x.pkgname, y.pkgname) AS pkg2,
           count(*) AS row_pairs,
           sum(1 / (log10(1 + x.m) * (1 + CAST(y.uptime AS HUGEINT) - x.uptime))) AS pair_sum
    FROM histories x
    JOIN histories y ON x.variant = y.variant AND x.aid = y.aid AND x.place < y.place
    GROUP BY ALL
),
nums AS (
    SELECT variant, pkgname, CAST(count(*) AS DOUBLE) AS num
    FROM sized WHERE aid IS NULL OR n <= max_runs GROUP BY ALL
),
scores AS (
    SELECT s.*, round(log10(pair_sum / sqrt(a.num * b.num)), 6) AS value
    FROM sums s
    JOIN nums a ON a.variant = s.variant AND a.pkgname = s.pkg1
    JOIN nums b ON b.variant = s.variant AND b.pkgname = s.pkg2
),
directed AS (
    SELECT variant, pkg1, pkg2, value FROM scores
    UNION ALL SELECT variant, pkg2, pkg1, value FROM scores
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY variant, pkg1 ORDER BY value DESC, pkg2) AS rn
    FROM directed
),
own AS (
    SELECT pkg1 AS pkg, aid
    FROM lists JOIN device_installs i ON i.pkg = pkg2
    WHERE rn <= 20 AND dt < (SELECT min(dt) FROM ad_shows)
),
shown AS (
    SELECT pkg, EXISTS (FROM own o WHERE o.pkg = s.pkg AND o.aid = s.aid) AS inside,
           EXISTS (FROM ad_clicks c WHERE c.pkg = s.pkg AND c.aid = s.aid) AS clicked
    FROM (SELECT DISTINCT pkg, aid FROM ad_shows JOIN advertised USING (pkg) WHERE aid IS NOT NULL) s
),
counts AS (
    SELECT pkg, count(*) FILTER (inside) AS shown_in,
           count(*) FILTER (inside AND clicked) AS clicked_in,
           count(*) FILTER (NOT inside) AS shown_out,
           count(*) FILTER (NOT inside AND clicked) AS clicked_out,
           count(*) FILTER (clicked) / count(*) AS p
    FROM shown GROUP BY pkg
)
SELECT * EXCLUDE (p),
       CASE WHEN shown_in > 0 AND shown_out > 0 AND p > 0 AND p < 1
            THEN (clicked_in / shown_in - clicked_out / shown_out)
                 / sqrt(p * (1 - p) * (1 / shown_in + 1 / shown_out)) END AS z
FROM counts
