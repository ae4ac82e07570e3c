SELECT label, train_rows,
       sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS balanced_weight,
       balanced_weight * if(label = 'malicious', 2, 1) AS boosted_weight
FROM ({split_sizes})
WHERE train_rows > 0
