"""cuvee: wine-quality classification on Spark.

- ``cuvee.spec``: the feature specification (measurements, grade, header names).
- ``cuvee.sources``: table readers, delivered ';'-delimited files, Spark's CSV reader.
- ``cuvee.functions``: column expressions for delimited lines and cells.
- ``cuvee.operators``: sample checks, metrics, profiles, the forest, request scoring.
- ``cuvee.plans``: jobs of (spark, folder) over the lab tables, and the URI-level jobs.
- ``cuvee.streaming``: the streaming loader and scorer, with exactly-once sinks.
"""
