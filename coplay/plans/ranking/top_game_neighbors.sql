SELECT pkg1name, pkg2name, value, rn FROM related WHERE rn <= 20
