"""scholarlake: a Spark-native engine for scholarly paper metadata.

Paper records arrive from harvests, Atom feeds or a message stream. They are
validated, scored per load batch, stored in a raw table keyed by
``(batch_id, arxiv_id)`` and refined into bronze, silver, gold and graph
tables. Every operator is a function from DataFrames to a DataFrame, so
Catalyst sees one plan from the scan to the sink.

Subpackages:

* ``functions`` - column expressions (text, dates, URLs, JSON).
* ``sources`` - readers for stored tables, feeds, CSV dumps and messages.
* ``operators`` - refinement, validation, quality, analytics, graph, lookup,
  text, similarity and model operators.
* ``plans`` - runnable jobs of ``(spark, root)`` that read the stored tables
  under ``root`` and return a result DataFrame.
* ``streaming`` - Structured Streaming decode, ingest and live counters.
"""

__version__ = "0.1.0"
