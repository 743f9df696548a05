WITH identified AS (
    SELECT run_id, workflow_id, created_at, try_cast(gathered_context AS JSON) -> 'call_id' AS id FROM workflow_runs
)
SELECT
    id ->> '$' AS call_id,
    run_id,
    workflow_id,
    timezone('UTC', created_at) AS created_at,
    count(*) OVER (PARTITION BY call_id) AS run_count
FROM identified
WHERE json_type(id) = 'VARCHAR' AND call_id <> ''
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY identified.created_at DESC, run_id DESC) = 1
