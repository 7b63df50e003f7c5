"""borderlake: a Spark-native star-schema lake for border admission records.

The package turns raw admission records, airport listings, city demographics and
the code-label file into a fact table and five dimensions, checks them, and
answers aggregate questions over them.  Every operator is a function from
DataFrames (or Columns) to a DataFrame (or Column); only readers, writers and
pipelines trigger Spark actions.
"""

__all__ = ["schemas", "session"]
