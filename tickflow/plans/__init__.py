"""Named jobs: each takes a Spark session and the folder holding the raw tables
and returns the job's result DataFrame (lazy; the caller decides how to run
or write it)."""
