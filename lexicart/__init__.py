"""lexicart: dictionary-based text mining and sales reporting on Apache Spark.

The library finds whole-word mentions of dictionary terms (drug names) in
publication titles, builds a nested mention graph per term, answers questions
over it, and produces revenue reports from sales lines.  Every job is a
composition of DataFrame transformations made of built-in Spark expressions,
so Catalyst plans, prunes and pushes down the work.

Sub-packages:

* ``sources``   -- table scans with declared schemas, CSV/JSON feeds, graph files
* ``functions`` -- column expressions: case folding, tokens, dates, money
* ``operators`` -- table operators: mention join, graph nesting and merging,
  validation, size-checked broadcasts, PageRank and connected components
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the mention and sales jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
