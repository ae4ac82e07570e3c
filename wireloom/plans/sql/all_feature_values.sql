-- One row per flow and each of the 18 features. The value x is null where it is missing.
SELECT flow_id, label, created_at, feature, if(isfinite(raw), raw, NULL) AS x
FROM (
    SELECT flow_id, label, created_at, COLUMNS(* EXCLUDE (flow_id, label, created_at))::DOUBLE
    FROM flow_features
) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (flow_id, label, created_at))))
