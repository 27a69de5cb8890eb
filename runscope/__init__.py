"""runscope: workload telemetry and cost analytics as Spark DataFrame jobs.

The package turns landed snapshots and event logs of workflow runs, Spark
applications, data pipelines and SQL warehouse queries into lifecycle events,
attributes billed usage to jobs and runs, parses cluster logs and builds the
reports that sit on top of them.

Layout:
    sources    loading landed tables and raw files, writing event stores
    functions  column expressions shared by the operators (times, URLs, tags)
    operators  DataFrame -> DataFrame transformations, one module per domain
    plans      named jobs: load the tables a job needs and run its operators
    streaming  Structured Streaming forms of the lifecycle and log jobs
"""

__version__ = "0.1.0"
