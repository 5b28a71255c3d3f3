SELECT pkg1name, pkg2name, value, rn FROM ranking
