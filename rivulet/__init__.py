"""rivulet: batch, streaming and machine-learning analytics jobs on Spark.

The library is organised by layer:

- ``rivulet.sources``: readers and writers (text lines, JSON lines, CSV,
  labelled messages, GeoJSON-style zones, Parquet tables).
- ``rivulet.functions``: column expressions (tokenizers, seeded hashing,
  string, date and array helpers).
- ``rivulet.operators``: DataFrame-to-DataFrame operators (relational,
  review analytics, recommendation, graph, geospatial, metrics).
- ``rivulet.models``: feature engineering and model training on MLlib.
- ``rivulet.streaming``: Structured Streaming jobs and sinks.
- ``rivulet.plans``: ready-made jobs over named input tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
