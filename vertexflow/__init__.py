"""vertexflow: turn flat person/relation tables into property-graph documents with Spark.

The package is organised the way a Spark job is:

* ``functions``  - column expressions (percent encoding, edge ids, property bags, policy rule)
* ``sources``    - readers and sinks (Parquet tables, the raw delimited zone, the document container)
* ``operators``  - DataFrame -> DataFrame building blocks (graph, documents, audits, traversals)
* ``plans``      - whole jobs that chain operators between a source and a sink
* ``streaming``  - Structured Streaming versions of the incremental jobs

Everything runs as built-in Spark SQL expressions unless a module says otherwise.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
