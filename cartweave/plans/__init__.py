"""End-to-end jobs. Each reads a run's tables, applies operators and writes the results to the run.

Start a job with ``warehouse.execute(job, run_id, **parameters)`` or from the command line. Its
writes are committed atomically when it returns, and each run id is applied only once, so any job
can safely be interrupted and resubmitted.
"""
