"""dockflow: bike-share station availability analytics on Apache Spark.

The package turns landed station-feed polls, geocoder replies and weather
replies into a station dimension, per-poll dock readings, station places,
hourly weather per zip code, and a 15-minute availability table per station
with neighbourhood and weather attached.  Every job is a DataFrame plan:
Catalyst prunes columns, pushes filters into the Parquet scans and picks the
join strategy; the only Python that runs inside tasks is the optional
external lookup in :mod:`dockflow.operators.lookup`.

Layout:

* ``sources``   - reading stored tables and decoding landed JSON documents
* ``functions`` - Column expressions (time, text, numbers, geocoder parts)
* ``operators`` - reusable DataFrame operators (rollup, joins, merges, checks)
* ``plans``     - the jobs: feed ingest, locations, weather, availability
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
