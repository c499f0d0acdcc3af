"""Job entry points. Each takes a SparkSession and the raw table folder, and returns a DataFrame.

Jobs that write output also take ``output_root``, the path of the target warehouse. If it is
omitted, they write to a new folder under the session's ``spark.checkpoint.dir``.
"""
