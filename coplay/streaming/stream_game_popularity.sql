SELECT pkgname, num FROM popularity
