"""bidlake: advertising bid-log analytics on Apache Spark.

The package turns raw bid-log lines (from a message stream or a stored
table) into typed, enriched events; groups them into user sessions; keeps
keyed event, session and daily-document tables; and computes the dashboard
reports and keyword-attendance jobs over them.  Everything is expressed with
the DataFrame API so Catalyst plans it and the same code serves batch and
Structured Streaming.

Layout:

* ``sources``    - readers for the raw log, the five dictionaries, places.
* ``functions``  - column expressions (parsing, user agents, geo, keywords).
* ``operators``  - DataFrame -> DataFrame steps (parse, enrich, sessions,
  reports, attendance, statistics).
* ``plans``      - end-to-end jobs that read a data folder and return a result.
* ``streaming``  - the live ingest job and the stateful / windowed streams.
"""

__all__ = ["session"]
