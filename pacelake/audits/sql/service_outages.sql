WITH hours AS (
    SELECT endpoint, date_trunc('hour', fetched_at) AS hour, count(*) FILTER (is_fault) AS faults,
           count(DISTINCT account_id) FILTER (is_fault) AS hit, 2 * hit < count(DISTINCT account_id) AS is_healthy
    FROM (SELECT *, coalesce(status = 429 OR status >= 500, true) AS is_fault FROM responses)
    GROUP BY endpoint, hour
),
down AS (FROM hours WHERE NOT is_healthy AND hit >= 2),
continued AS (
    SELECT later.endpoint, later.hour
    FROM down later
    JOIN down earlier ON earlier.endpoint = later.endpoint AND date_diff('hour', earlier.hour, later.hour) BETWEEN 1 AND 3
    ANTI JOIN hours ON hours.endpoint = later.endpoint AND hours.is_healthy AND hours.hour BETWEEN earlier.hour AND later.hour
),
starts AS (SELECT endpoint, hour FROM down EXCEPT FROM continued)
SELECT down.endpoint, starts.hour AS outage_start, max(down.hour) + INTERVAL 1 HOUR AS outage_end,
       sum(faults)::BIGINT AS failed_requests, max(hit) AS peak_accounts
FROM down ASOF JOIN starts ON down.endpoint = starts.endpoint AND down.hour >= starts.hour
GROUP BY down.endpoint, starts.hour
