WITH RECURSIVE edges AS MATERIALIZED (
    SELECT pkg1name AS src, pkg2name AS dst,
           pow(10, value) / sum(pow(10, value)) OVER (PARTITION BY pkg1name) AS share
    FROM related WHERE rn <= 20
    UNION ALL SELECT pkg1name, pkg1name, 0 FROM related WHERE rn = 1
),
scores(step, pkg, neighbor, score) AS (
    SELECT 0, pkg, pkg, CAST(1 AS DOUBLE) FROM advertised WHERE pkg IN (SELECT src FROM edges)
    UNION ALL
    SELECT step + 1, pkg, dst, 0.85 * sum(score * share) + CASE WHEN dst = pkg THEN 0.15 ELSE 0 END
    FROM scores JOIN edges ON src = neighbor
    WHERE step < 10
    GROUP BY step, pkg, dst
)
SELECT pkg,
       CAST(row_number() OVER (
            PARTITION BY pkg ORDER BY round(log10(score), 6) DESC, neighbor) AS INT) AS rn,
       neighbor, score
FROM scores
WHERE step = 10 AND neighbor <> pkg AND score > 0
QUALIFY rn <= 200
