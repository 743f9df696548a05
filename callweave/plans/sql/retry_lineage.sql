WITH RECURSIVE climb AS (
    SELECT queued_run_id, campaign_id, queued_run_id AS reached, parent_queued_run_id AS next_up, 0 AS depth
    FROM queued_runs
    UNION ALL
    SELECT climb.queued_run_id, climb.campaign_id, up.queued_run_id, up.parent_queued_run_id, depth + 1
    FROM climb
    JOIN queued_runs AS up ON up.queued_run_id = climb.next_up AND up.campaign_id = climb.campaign_id
    -- Only a cycle makes a climb longer than the table.
    WHERE depth < (SELECT count(*) FROM queued_runs)
)
SELECT queued_run_id, campaign_id, reached AS root_queued_run_id, depth, count(*) OVER (PARTITION BY reached) AS tree_size
FROM climb
WHERE next_up IS NULL
