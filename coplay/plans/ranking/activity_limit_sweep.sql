WITH variant_rows AS (
    SELECT max_runs AS variant, * FROM (SELECT unnest([25, 50, 100]) AS max_runs, * FROM typed_runs)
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
links AS (
    SELECT *, row_number() OVER (PARTITION BY variant, pkg1 ORDER BY value DESC, pkg2) AS rn
    FROM directed WHERE pkg1 <> pkg2 QUALIFY rn <= 20
)
SELECT l.max_runs,
       (SELECT count(DISTINCT aid) FROM sized
        WHERE variant = l.max_runs AND n >= 2 AND n < variant) AS users,
       (SELECT CAST(coalesce(sum(sums.row_pairs), 0) AS BIGINT) FROM sums
        WHERE variant = l.max_runs) AS row_pairs,
       (SELECT count(*) FROM scores WHERE variant = l.max_runs) AS name_pairs,
       (SELECT count(*) FROM links WHERE variant = l.max_runs) AS links,
       (SELECT count(*) FROM links x JOIN links y USING (pkg1, pkg2)
        WHERE x.variant = l.max_runs AND y.variant = 50) AS kept_links
FROM (VALUES (25), (50), (100)) l(max_runs)
