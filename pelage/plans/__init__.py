"""Ready-to-run jobs over a folder of the classifier's tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs whose result
can be stated in SQL ship that statement beside them as ``<job>.sql``; it reads
the tables as views named after them.
"""
