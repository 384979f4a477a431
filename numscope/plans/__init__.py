"""End-to-end jobs.  Each public function takes (spark, data_dir, ...) and
returns a DataFrame; jobs with side effects (written tables, saved models,
run records) write under a new run folder and return what they wrote."""
