WITH latest AS (
    SELECT max(dt) AS dt FROM (SELECT dt FROM app_runs UNION ALL SELECT dt FROM device_installs)
),
variant_rows AS (
    SELECT 'before' AS variant, 50 AS max_runs, *
    FROM typed_runs WHERE dt < (SELECT dt FROM latest)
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
earlier AS (
    SELECT aid, min(wave) AS old_wave
    FROM device_installs i
    JOIN lists ON pkg2 = i.pkg AND pkg1 IN (SELECT pkg FROM advertised)
    JOIN wave_cuts ON rn <= wave
    WHERE aid IS NOT NULL AND dt < (SELECT dt FROM latest)
    GROUP BY aid
),
later AS (
    SELECT aid, min(wave) AS new_wave FROM waves WHERE aid IS NOT NULL GROUP BY aid
)
SELECT aid, old_wave, new_wave,
       CASE WHEN old_wave IS NULL THEN 'add' WHEN new_wave IS NULL THEN 'remove'
            ELSE 'move' END AS action
FROM earlier FULL JOIN later USING (aid)
WHERE old_wave IS DISTINCT FROM new_wave
