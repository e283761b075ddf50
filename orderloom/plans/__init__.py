"""The jobs: each ``run_*`` function takes a session and a folder of source tables
and returns the job's result as a DataFrame."""
