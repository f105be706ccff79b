WITH profiles AS (
    (WITH profiled AS (FROM $event_mart) SELECT 'event_mart' AS mart, * FROM $column_profile)
    UNION ALL BY NAME
    (WITH profiled AS (FROM $page_mart) SELECT 'page_mart' AS mart, * FROM $column_profile)
    UNION ALL BY NAME
    (WITH profiled AS (FROM $session_mart) SELECT 'session_mart' AS mart, * FROM $column_profile)
    UNION ALL BY NAME
    (WITH profiled AS (FROM $user_mart) SELECT 'user_mart' AS mart, * FROM $column_profile)
    UNION ALL BY NAME
    (WITH profiled AS (FROM $funnel_a_mart) SELECT 'funnel_a_mart' AS mart, * FROM $column_profile)
    UNION ALL BY NAME
    (WITH profiled AS (FROM $funnel_b_mart) SELECT 'funnel_b_mart' AS mart, * FROM $column_profile)
)
SELECT
    mart,
    column_name,
    replace(lower(profile.kind), 'varchar', 'string') AS data_type,
    profile.row_cnt,
    profile.null_cnt
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (mart)) INTO NAME column_name VALUE profile)
