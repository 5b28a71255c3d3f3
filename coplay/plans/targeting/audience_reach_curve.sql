WITH reached AS (
    SELECT aid, min(rn) AS best,
           min(rn) FILTER (dt > (SELECT max(dt) FROM device_installs) - 14) AS best_14d
    FROM device_installs i JOIN offer_lists ON neighbor = i.pkg
    WHERE aid IS NOT NULL GROUP BY aid
)
SELECT CAST(cut AS INT) AS k,
       (SELECT count(DISTINCT neighbor) FROM offer_lists WHERE rn <= cut) AS seed_games,
       (SELECT count(*) FROM reached WHERE best <= cut) AS users,
       (SELECT count(*) FROM reached WHERE best = cut) AS added_users,
       (SELECT count(*) FROM reached WHERE best_14d <= cut) AS users_14d,
       (SELECT count(*) FROM reached WHERE best <= cut)
           / (SELECT nullif(count(DISTINCT aid), 0) FROM device_installs) AS share
FROM range(1, 201) cuts(cut)
