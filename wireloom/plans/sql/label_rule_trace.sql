SELECT session_id, rule_no, label FROM ({labelled_sessions})
