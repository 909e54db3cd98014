SELECT * REPLACE (level_side AS side) FROM checked_updates WHERE defect IS NULL
