-- Mean CPU of driver nodes per one-minute bucket, cluster and host.
SELECT to_timestamp(floor(epoch(observed_at) / 60) * 60) AS bucket_start, cluster_id, hostname,
       count(*) AS samples, avg(cpu_percent) AS avg_cpu_percent
FROM host_samples
WHERE is_driver_node
GROUP BY 1, 2, 3
