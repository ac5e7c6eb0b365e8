"""searchkin: group and match users by what they search for, on Spark.

The library turns raw search-log lines into per-user keyword profiles, embeds
keywords and users as 6-dimensional vectors, clusters users with K-Means and
answers exact similarity queries (nearest neighbours, radius, box and point
lookups, neighbour joins across whole tables) over user vector tables, with
bulk insert, upsert, merge and delete to keep those tables current.

Layout:

* ``functions`` - Column expressions (line splitting, vector checks, distances).
* ``sources``   - readers and writers for the text formats, models and tables.
* ``operators`` - DataFrame-to-DataFrame operators.
* ``plans``     - named jobs that bind operators to a directory of tables.
* ``streaming`` - Structured Streaming versions of the ingest and update jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
