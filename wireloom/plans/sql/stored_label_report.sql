SELECT label,
       list_position(['malicious', 'suspicious', 'benign', 'background'], label) AS severity_order,
       {class_measures}
FROM session_archive JOIN archive_labels ON flow_id = session_id
GROUP BY label
