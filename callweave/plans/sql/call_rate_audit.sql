WITH starts AS (
    SELECT
        r.run_id,
        c.organization_id,
        count(*) OVER (
            PARTITION BY c.organization_id ORDER BY epoch_us(r.created_at) RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW
        ) AS starts_in_second,
        c.rate_limit_per_second AS rate_limit
    FROM workflow_runs AS r
    JOIN campaigns AS c USING (campaign_id)
)
SELECT *, starts_in_second > rate_limit AS over_limit FROM starts
