"""quayline: shipment-delay analytics for multi-tenant ERP event streams on Spark.

The package turns raw ERP broker messages into layered tables (bronze envelopes,
deduplicated and typed silver events with a dead-letter side, gold aggregates and a
labelled order table), builds point-in-time features, trains and registers a
boosted-tree delay model, and scores, explains and logs delay-risk requests in batch
or as a stream. Every step is a Spark DataFrame plan.

Layout:

- ``sources``   reading the event topic and stored tables, writing sinks
- ``functions`` column-level helpers (lenient parsing, orderings, tree compilation,
                exact positional indexing)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs over a folder of source tables
- ``streaming`` the continuous ingest and scoring queries
"""

__all__ = ["config", "schemas"]
