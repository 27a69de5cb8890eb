"""Named jobs.

Each function takes a session and the folder holding the landed tables (one
``<name>.parquet`` dataset per table), plus the job's own parameters, and
returns the job's result DataFrame. Jobs that publish tables also take the
folder to write to; without one they write below the session's shared folder.
"""
