"""keyedflow: keyed-record stream operators on Spark DataFrames.

Routes, filters and transforms keyed records; folds them per key in log
order; joins two streams within a time bound; aggregates over tumbling,
hopping, gapped, sliding and session windows with late-record handling;
and encodes or decodes binary and Avro topics. Every operator is a function
over DataFrames, batch or streaming, so planning, shuffles and state stay
with Spark.
"""

__version__ = "0.1.0"
