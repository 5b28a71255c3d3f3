SELECT *, (SELECT min(c.wave) FROM wave_cuts c WHERE c.wave >= best_rn) AS wave
FROM (SELECT pkg, aid, min(rn) AS best_rn, arg_min(neighbor, rn) AS via,
             CAST(count(*) AS INT) AS matches
      FROM list_matches ANTI JOIN holdings USING (aid, pkg)
      GROUP BY pkg, aid)
