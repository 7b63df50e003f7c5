"""Jobs: each reads the delivered tables from a source folder and runs one operator or pipeline.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.  Jobs that
write tables write them under the session's shared checkpoint folder and
return the written table as read back.
"""
