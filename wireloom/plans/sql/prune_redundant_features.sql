WITH strengths AS (
    SELECT feature, coalesce(eta_squared, 0) AS eta,
           row_number() OVER (ORDER BY round(coalesce(eta_squared, 0), 9) DESC, place) AS standing
    FROM ({feature_positions})
    LEFT JOIN ({kruskal_wallis_effects}) USING (feature)
), rivals AS (
    SELECT unnest([feature1, feature2]) AS feature, unnest([feature2, feature1]) AS rival
    FROM ({correlated_pairs})
)
SELECT own.feature, own.eta AS eta_squared, count(winner.feature) = 0 AS kept,
       arg_min(winner.feature, winner.standing) AS dropped_for
FROM strengths own
LEFT JOIN rivals ON rivals.feature = own.feature
LEFT JOIN strengths winner ON winner.feature = rival AND winner.standing < own.standing
GROUP BY own.feature, own.eta
