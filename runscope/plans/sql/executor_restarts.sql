-- Per application and executor: samples, restarts (polls at which any cumulative
-- counter fell below the previous sample's) and the time of the last restart.
-- Samples are ordered by poll time, then by the counter values.
WITH samples AS (
    SELECT app_id, observed_at, e.id AS executor_id,
           coalesce(e.completedTasks, 0) AS c1, coalesce(e.failedTasks, 0) AS c2,
           coalesce(e.totalTasks, 0) AS c3, coalesce(e.totalDuration, 0) AS c4,
           coalesce(e.totalGCTime, 0) AS c5, coalesce(e.totalInputBytes, 0) AS c6,
           coalesce(e.totalShuffleRead, 0) AS c7, coalesce(e.totalShuffleWrite, 0) AS c8
    FROM (SELECT app_id, observed_at, unnest(executors) AS e FROM spark_app_polls)
),
steps AS (
    SELECT *,
        lag(c1) OVER w AS p1, lag(c2) OVER w AS p2, lag(c3) OVER w AS p3, lag(c4) OVER w AS p4,
        lag(c5) OVER w AS p5, lag(c6) OVER w AS p6, lag(c7) OVER w AS p7, lag(c8) OVER w AS p8
    FROM samples
    WINDOW w AS (PARTITION BY app_id, executor_id ORDER BY observed_at, c1, c2, c3, c4, c5, c6, c7, c8)
),
flagged AS (
    SELECT app_id, executor_id, observed_at,
        coalesce(c1 < p1 OR c2 < p2 OR c3 < p3 OR c4 < p4 OR c5 < p5 OR c6 < p6 OR c7 < p7 OR c8 < p8,
                 false) AS fell
    FROM steps
)
SELECT app_id, executor_id, count(*) AS sample_count, count(*) FILTER (WHERE fell) AS restart_count,
       max(observed_at) FILTER (WHERE fell) AS last_restart_at
FROM flagged
GROUP BY app_id, executor_id
