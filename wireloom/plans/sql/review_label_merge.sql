SELECT flow_id, coalesce(reviewed_class, f.label) AS label, review_id,
       coalesce(reviewed_class, f.label) IS DISTINCT FROM f.label AS changed
FROM flow_features f
LEFT JOIN ({classed_reviews}) USING (flow_id)
QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY reviewed_at DESC, review_id DESC) = 1
