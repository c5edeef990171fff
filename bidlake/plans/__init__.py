"""End-to-end jobs.  Each public function takes ``(spark, data_dir)`` (plus
optional parameters), reads the stored tables of that folder and returns the
result as a DataFrame; writers also persist it."""
