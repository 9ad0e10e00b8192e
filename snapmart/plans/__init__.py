"""Jobs and reports.  Functions named ``run_*`` take ``(spark, root)`` where
``root`` is the folder holding the input tables, and return a DataFrame."""
