SELECT * EXCLUDE (lat_dd, long_dd) FROM {merge_visit_revisions}
