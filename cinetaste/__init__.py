"""Content-based film personalization and taste analytics on Spark.

Subpackages:

* ``sources``   -- explicit schemas and readers for catalog, documents and action log.
* ``functions`` -- column expressions (vector math) and the model's fixed constants.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- jobs that read a table folder and compose the operators.
* ``streaming`` -- Structured Streaming jobs over the action log.
"""
