"""Reusable DataFrame operators of the warehouse.

* :mod:`starmart.operators.incremental` - marks, mark filters, latest
  versions, upserts, anti joins and schema sync.
* :mod:`starmart.operators.joins` - size-checked broadcast lookups.
* :mod:`starmart.operators.aggregates` - means, ranked listings and top-k.
* :mod:`starmart.operators.quality` - declarative data checks.
* :mod:`starmart.operators.drift` - column summaries that merge across batches.
* :mod:`starmart.operators.dependencies` - columns that determine others.
* :mod:`starmart.operators.clustering` - a layout for filters on two columns.
* :mod:`starmart.operators.retrieval` - context corpus and nearest neighbours.
"""
