SELECT * FROM changed_log
