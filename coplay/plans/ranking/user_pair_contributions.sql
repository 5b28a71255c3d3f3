SELECT aid, pkg1, pkg2, proximity, contribution FROM run_pairs
