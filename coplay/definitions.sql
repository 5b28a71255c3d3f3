-- Terms that the statements of the queries share.
WITH typed_runs AS (
    SELECT aid, pkgname, gp, dt, uptime AS raw_uptime,
           CASE WHEN regexp_full_match(uptime, '[+-]?[0-9]+')
                THEN TRY_CAST(uptime AS BIGINT) END AS uptime
    FROM app_runs
),
game_rows AS (
    SELECT *, pkgname IS NOT NULL AND uptime IS NOT NULL AS usable,
           count(*) OVER (PARTITION BY aid) AS n
    FROM typed_runs
    WHERE starts_with(gp, 'game_')
),
active_rows AS (
    SELECT * FROM game_rows WHERE aid IS NOT NULL AND n BETWEEN 2 AND 49
),
counting_rows AS (
    SELECT * FROM game_rows WHERE aid IS NULL OR n <= 50
),
history_rows AS (
    SELECT aid, pkgname, uptime, gp, count(*) OVER (PARTITION BY aid) AS m,
           row_number() OVER (PARTITION BY aid ORDER BY uptime, pkgname, gp) AS place
    FROM active_rows
    WHERE usable
),
run_pairs AS (
    SELECT x.aid, least(x.pkgname, y.pkgname) AS pkg1, greatest(x.pkgname, y.pkgname) AS pkg2,
           least(x.gp, y.gp) AS gp1, greatest(x.gp, y.gp) AS gp2,
           CAST(CAST(y.uptime AS HUGEINT) - x.uptime AS DOUBLE) AS gap,
           1 / (1 + gap) AS proximity, proximity / log10(1 + x.m) AS contribution
    FROM history_rows x JOIN history_rows y ON x.aid = y.aid AND x.place < y.place
),
popularity AS (
    SELECT pkgname, count(*) AS num FROM counting_rows GROUP BY pkgname
),
scored_pairs AS (
    SELECT s.*, a.num AS num1, b.num AS num2,
           log10(pair_sum / sqrt(CAST(a.num AS DOUBLE) * b.num)) AS value
    FROM (SELECT pkg1, pkg2, count(*) AS row_pairs, sum(contribution) AS pair_sum
          FROM run_pairs GROUP BY pkg1, pkg2) s
    JOIN popularity a ON a.pkgname = s.pkg1
    JOIN popularity b ON b.pkgname = s.pkg2
),
ranking AS (
    SELECT *, CAST(row_number() OVER (
                   PARTITION BY pkg1name ORDER BY round(value, 6) DESC, pkg2name) AS INT) AS rn
    FROM (SELECT pkg1 AS pkg1name, pkg2 AS pkg2name, value FROM scored_pairs
          UNION ALL SELECT pkg2, pkg1, value FROM scored_pairs)
),
related AS (
    SELECT pkg1name, pkg2name, value,
           CAST(row_number() OVER (PARTITION BY pkg1name ORDER BY ranking.rn) AS INT) AS rn
    FROM ranking
    WHERE pkg1name <> pkg2name
),
advertised AS (
    SELECT DISTINCT pkg FROM offers WHERE pkg IS NOT NULL
),
offer_lists AS (
    SELECT pkg, pkg2name AS neighbor, value, rn
    FROM ranking JOIN advertised ON pkg = pkg1name
    WHERE rn <= 200
),
wave_cuts(wave) AS (
    VALUES (20), (40), (100), (200)
),
waves AS (
    SELECT DISTINCT wave, aid
    FROM device_installs i
    JOIN offer_lists l ON l.neighbor = i.pkg
    JOIN wave_cuts ON l.rn <= wave
),
holdings AS (
    SELECT DISTINCT aid, pkg FROM device_installs WHERE aid IS NOT NULL AND pkg IS NOT NULL
),
list_matches AS (
    SELECT l.pkg, h.aid, l.neighbor, min(l.rn) AS rn, max(l.value) AS value
    FROM offer_lists l JOIN holdings h ON h.pkg = l.neighbor
    GROUP BY ALL
),
ad_events AS (
    SELECT 'show' AS kind, aid, pkg, ts, dt FROM ad_shows
    UNION ALL SELECT 'click', aid, pkg, ts, dt FROM ad_clicks
    UNION ALL SELECT 'install', aid, pkg, ts, dt FROM ad_installs
)
