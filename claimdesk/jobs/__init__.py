"""Claims office jobs, organized as one package per desk.

Every job is a function that takes ``(spark, input_dir)`` and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
