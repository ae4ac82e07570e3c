SELECT *, {rule_columns} FROM session_archive
