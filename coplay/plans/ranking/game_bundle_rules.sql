WITH RECURSIVE items AS (
    SELECT DISTINCT aid, pkgname FROM active_rows WHERE pkgname IS NOT NULL
),
total AS (
    SELECT count(DISTINCT aid) AS baskets FROM items
),
held(aid, games) AS (
    SELECT DISTINCT aid, CAST([] AS VARCHAR[]) FROM items
    UNION ALL
    SELECT aid, grown
    FROM (SELECT aid, list_append(games, pkgname) AS grown
          FROM held JOIN items USING (aid) WHERE len(games) = 0 OR pkgname > games[-1])
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, baskets / 1000) FROM total)
),
sets AS (
    SELECT games, count(*) AS users FROM held GROUP BY games
),
members AS (
    SELECT list_filter(games, lambda game: game <> pkgname) AS "others", pkgname, users
    FROM (SELECT *, unnest(games) AS pkgname FROM sets WHERE len(games) > 1)
)
SELECT m.*, m.users / rest.users AS confidence,
       confidence / (alone.users / (SELECT baskets FROM total)) AS lift
FROM members m
JOIN sets rest ON rest.games = m."others"
JOIN sets alone ON alone.games = [m.pkgname]
