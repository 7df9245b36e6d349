"""Batch entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``warehouse_dir`` or ``output_dir``. If omitted, output goes to
scratch space under ``spark.checkpoint.dir``, which is kept until the application exits.
"""
