SELECT DISTINCT review_id, flow_id, reviewed_at, label AS reviewed_class
FROM analyst_reviews r
JOIN verdict_classes v ON v.verdict = lower(trim(r.verdict, ' '))
