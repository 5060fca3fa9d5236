"""Analyses (DataFrame -> DataFrame) and the jobs that run them on a folder of
source tables.  A job is named ``run_<analysis>`` and takes ``(spark, root)``,
where ``root`` is the folder holding the source tables."""
