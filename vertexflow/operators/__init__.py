"""DataFrame -> DataFrame building blocks: graph, documents, reports, traversals, audits, upserts."""
