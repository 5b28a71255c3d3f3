SELECT aid, pkg, ts AS last_ts, dt AS loaded_on
FROM device_installs
WHERE aid IS NOT NULL AND pkg IS NOT NULL AND CAST(ts AS DATE) <= dt
QUALIFY row_number() OVER (PARTITION BY aid, pkg ORDER BY ts DESC, dt) = 1
    AND CAST(ts AS DATE) > (SELECT max(dt) FROM device_installs) - 30
