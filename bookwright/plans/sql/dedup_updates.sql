SELECT DISTINCT * FROM l2_updates
