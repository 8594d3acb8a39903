"""Jobs over a data folder: each ``name(spark, data_dir, ...)`` reads the tables it needs
and returns the job's result DataFrame.  Jobs with side effects also offer a ``run_*``
function that writes their output to the given locations."""
