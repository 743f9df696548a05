WITH coded AS (
    SELECT workflow_id, run_id, created_at, try_cast(gathered_context AS JSON) -> 'mapped_call_disposition' AS code
    FROM workflow_runs
),
earliest AS (
    SELECT workflow_id, run_id, created_at, code ->> '$' AS disposition
    FROM coded
    WHERE json_type(code) = 'VARCHAR' AND disposition <> ''
    QUALIFY row_number() OVER (PARTITION BY workflow_id, disposition ORDER BY created_at, run_id) = 1
)
SELECT
    workflow_id,
    disposition,
    (row_number() OVER (PARTITION BY workflow_id ORDER BY created_at, run_id))::INT AS position,
    run_id AS first_run_id,
    timezone('UTC', created_at) AS first_seen_at
FROM earliest
