"""Whole jobs over a folder of source tables.

Every ``run_*`` function takes ``(spark, tables_dir)``, reads the source tables it
needs from that folder, performs the job's writes under the lake folder for that
source (see :mod:`quayline.config`) and returns the job's result as a DataFrame.
"""
