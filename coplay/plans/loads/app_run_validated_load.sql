SELECT aid, pkgname, uptime, gp, dt,
       CASE WHEN raw_uptime IS NOT NULL AND uptime IS NULL THEN 'bad_uptime'
            WHEN aid IS NULL THEN 'no_aid' WHEN pkgname IS NULL THEN 'no_pkgname'
            WHEN uptime IS NULL THEN 'no_uptime' WHEN gp IS NULL THEN 'no_gp'
            ELSE 'ok' END AS status
FROM typed_runs
