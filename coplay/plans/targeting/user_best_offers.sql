SELECT aid,
       CAST(row_number() OVER (PARTITION BY aid ORDER BY round(score, 6) DESC, pkg) AS INT) AS rn,
       pkg, score
FROM (SELECT pkg, aid, log10(sum(pow(10, value))) AS score
      FROM list_matches ANTI JOIN holdings USING (aid, pkg)
      GROUP BY pkg, aid)
QUALIFY rn <= 3
