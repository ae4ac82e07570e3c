SELECT label,
       list_position(['malicious', 'suspicious', 'benign', 'background'], label) AS severity_order,
       {class_measures}
FROM ({labelled_sessions})
GROUP BY label
