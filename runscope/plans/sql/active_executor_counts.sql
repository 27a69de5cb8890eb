-- Distinct active executors and distinct cached RDD partitions per application name.
WITH apps AS (SELECT DISTINCT app_name FROM spark_app_polls),
ex AS (
    SELECT app_name, count(DISTINCT (app_id, e.id)) AS active_executors
    FROM (SELECT app_name, app_id, unnest(executors) AS e FROM spark_app_polls)
    WHERE e.isActive
    GROUP BY app_name
),
parts AS (
    SELECT app_name, count(DISTINCT (app_id, rid, rname, p.blockName)) AS rdd_partitions
    FROM (
        SELECT app_name, app_id, r.id AS rid, r.name AS rname, unnest(r.partitions) AS p
        FROM (SELECT app_name, app_id, unnest(rdds) AS r FROM spark_app_polls)
    )
    GROUP BY app_name
)
SELECT a.app_name, coalesce(ex.active_executors, 0) AS active_executors,
       coalesce(parts.rdd_partitions, 0) AS rdd_partitions
FROM apps a
LEFT JOIN ex ON a.app_name = ex.app_name
LEFT JOIN parts ON a.app_name = parts.app_name
