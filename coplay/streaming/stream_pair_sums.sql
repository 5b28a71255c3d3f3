SELECT pkg1, pkg2, row_pairs, pair_sum FROM scored_pairs
