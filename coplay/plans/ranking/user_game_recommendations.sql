WITH played AS (
    SELECT DISTINCT aid, pkgname FROM game_rows WHERE aid IS NOT NULL AND pkgname IS NOT NULL
),
candidates AS (
    SELECT aid, pkg2name AS pkgname, log10(sum(pow(10, value))) AS score, count(*) AS sources
    FROM played JOIN related ON pkg1name = played.pkgname AND rn <= 20
    GROUP BY aid, pkg2name
)
SELECT aid,
       CAST(row_number() OVER (PARTITION BY aid ORDER BY round(score, 6) DESC, pkgname) AS INT) AS rn,
       pkgname, score, sources
FROM candidates ANTI JOIN played USING (aid, pkgname)
QUALIFY rn <= 10
