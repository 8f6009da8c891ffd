"""rsvpflow: Spark jobs for a stream of event-RSVP messages.

The library reads RSVP messages from a topic (Kafka, or an exported copy of
one), validates and parses their JSON against a declared schema, flattens
them into detail records and keeps running counts per group location and
response.  Around that core it offers batch reports over the topic, the
landed feed files, the detail collection and the count changelog.

Every transform is a plain ``DataFrame -> DataFrame`` function, so the same
code serves checkpointed Structured Streaming queries and batch backfills.

Packages: ``sources`` (readers), ``functions`` (column helpers),
``operators`` (transforms), ``streaming`` (queries and sinks) and ``plans``
(ready jobs over a folder of stored tables).
"""
