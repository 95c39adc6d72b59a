"""hitcount: web-traffic and text analytics as Spark DataFrame jobs.

The library turns raw web-server access logs into typed hits, cuts each
visitor's hits into visits, builds the ten-field page-view table, and derives
traffic, visit, geography, bot and text reports from them.  Every operator is a
function that takes and returns DataFrames, so the jobs compose with
``DataFrame.transform`` and run unchanged on a laptop or a cluster.

Sub-packages:

* ``functions``  - column expressions (log-line parsing, paths, agents, words).
* ``operators``  - reusable DataFrame operators (keyed sums, word counts,
  sessionizing, range lookups, sketches, page rank).
* ``sources``    - schema-checked readers and writers.
* ``plans``      - named reports that read tables from a data folder.
* ``streaming``  - Structured Streaming versions of the ingest and reports.
* ``jobs``       - command-line entry points taking input and output locations.
"""

__version__ = "0.1.0"
