SELECT * EXCLUDE (group_root) FROM grouped
