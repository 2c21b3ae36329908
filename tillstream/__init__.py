"""tillstream: sales analytics over transaction topics and archives, on Spark.

The package turns JSON sales transactions (from a Kafka topic, a topic
folder, or a decoded archive table) into three results: the revenue history
(one cumulative row per counted sale), all-time totals per product, and
all-time totals per store. Every operator is a ``DataFrame -> DataFrame``
function, so one definition serves batch backfills and Structured Streaming.

Layout:

* ``functions``  column expressions (money, arrival order, timestamps, ids)
* ``operators``  DataFrame operators (decode, validate, lines, totals,
  running totals, merges, offsets, reconciliation)
* ``sources``    tables, topics (Kafka or a folder with Kafka's columns),
  the synthetic generator, and the result-table sinks
* ``streaming``  streaming versions of the aggregates and running totals
* ``plans``      whole jobs: backfill, resume, rebuild, producer
"""

from tillstream.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
