"""hackline: taxi-trip ELT and analytics on Apache Spark.

The package loads monthly trip files whose schemas drift, repairs their times
and money, stages and deduplicates trips into a fact table with a zone
dimension, checks data quality before publishing, lays tables out for fast
time-range reads, restores and clones tables, and answers operational and
analytical questions. Everything runs as Spark DataFrame / SQL / Structured
Streaming plans; no trip rows pass through the Python driver.

Subpackages:

* ``functions``  -- Column -> Column building blocks (time, money, codes, keys)
* ``sources``    -- readers, schema-drift loading, table lifecycle and layouts
* ``operators``  -- relational helpers, data-quality checks, sketches, graphs, models
* ``plans``      -- the models and named jobs built from the pieces above
* ``streaming``  -- Structured Streaming jobs over landed trip files
"""

__version__ = "0.1.0"
