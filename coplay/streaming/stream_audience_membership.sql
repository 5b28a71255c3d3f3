SELECT aid, min(rn) AS best_rn, min(wave) AS wave, min(ts) AS first_ts, max(ts) AS last_ts
FROM device_installs i
JOIN offer_lists ON neighbor = i.pkg
JOIN wave_cuts ON rn <= wave
WHERE aid IS NOT NULL
GROUP BY aid
