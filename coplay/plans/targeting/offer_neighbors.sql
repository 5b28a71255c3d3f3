SELECT pkg, rn, neighbor, value, (SELECT min(c.wave) FROM wave_cuts c WHERE c.wave >= rn) AS wave,
       (SELECT count(*) FROM holdings h WHERE h.pkg = neighbor) AS installers
FROM offer_lists
