SELECT feature1, feature2, correlation
FROM ({all_correlations})
JOIN ({feature_positions}) a ON a.feature = feature1
JOIN ({feature_positions}) b ON b.feature = feature2
WHERE a.place < b.place AND abs(correlation) > 0.8
