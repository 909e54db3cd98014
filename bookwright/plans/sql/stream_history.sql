SELECT * FROM scd2_history
