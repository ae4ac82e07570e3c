SELECT label, count(*) AS flows,
       100 * flows / (SELECT count(*) FROM flow_features) AS percentage,
       (SELECT count(*) FROM flow_features) AS total_flows,
       count(*) OVER () AS class_count
FROM flow_features
WHERE label IS NOT NULL
GROUP BY label
