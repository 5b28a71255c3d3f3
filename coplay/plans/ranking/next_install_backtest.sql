WITH variant_rows AS (
    SELECT 'before' AS variant, 50 AS max_runs, *
    FROM typed_runs WHERE dt <= (SELECT max(dt) FROM device_installs) - 7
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
firsts AS (
    SELECT aid, pkg, min(dt) > (SELECT max(dt) FROM device_installs) - 7 AS recent
    FROM device_installs WHERE aid IS NOT NULL AND pkg IS NOT NULL GROUP BY aid, pkg
),
ranked_cases AS (
    SELECT added.aid, min(rn) AS rn
    FROM firsts added
    JOIN firsts held ON held.aid = added.aid AND added.recent AND NOT held.recent
    LEFT JOIN lists ON pkg1 = added.pkg AND pkg2 = held.pkg
    WHERE added.pkg IN (SELECT pkg1 FROM lists)
    GROUP BY added.aid, added.pkg
)
SELECT wave AS k, count(aid) AS cases, count(*) FILTER (rn <= wave) AS hits,
       hits / nullif(cases, 0) AS hit_rate,
       coalesce(sum(1 / rn) FILTER (rn <= wave), 0) / nullif(cases, 0) AS mrr
FROM wave_cuts LEFT JOIN ranked_cases ON true
GROUP BY wave
