"""Arrival order.

A DataFrame has no order, so every order-dependent result (running totals,
the first name of a product) takes an explicit key. Broker time, then
partition, then offset orders messages across partitions; rows tied on all
three are copies of one message.
"""

from __future__ import annotations

# Arrival order of the decoded archive (sale_events).
ARCHIVE_ORDER = ("kafkaTimestamp", "kafkaPartition", "kafkaOffset")

# Arrival order of raw topic messages (Kafka's columns).
TOPIC_ORDER = ("timestamp", "partition", "offset")

# Arrival order inside the normalised sales lines built by operators.lines.
LINE_ORDER = ("arrival_time", "arrival_partition", "arrival_offset")
