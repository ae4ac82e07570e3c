-- Each class's train and test rows. Spare test places go to the largest remainders.
WITH sizes AS (
    SELECT label, count(*) AS c, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t
    FROM flow_features
    WHERE label IS NOT NULL
    GROUP BY label
), claims AS (
    SELECT *, t - sum(c * t // n) OVER () AS spare,
           row_number() OVER (ORDER BY c * t % n DESC, label) AS place
    FROM sizes
)
SELECT label, (c * t // n + (place <= spare)::INT)::BIGINT AS test_rows, c - test_rows AS train_rows
FROM claims
