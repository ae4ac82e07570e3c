SELECT split_name, label, flows, 100 * flows / sum(flows) OVER side AS percentage,
       (sum(flows) OVER side)::BIGINT AS total_flows, count(*) OVER side AS class_count
FROM (
    SELECT label, unnest(['train', 'test']) AS split_name, unnest([train_rows, test_rows]) AS flows
    FROM ({split_sizes})
)
WHERE flows > 0
WINDOW side AS (PARTITION BY split_name)
