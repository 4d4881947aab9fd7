"""editpulse: Spark jobs for a feed of page-change events.

The package turns raw change feeds (captured server-sent-event frames, topic
records, typed archives) into a replay-safe table of per-minute activity
metrics and answers dashboard questions over that table.

Layout:

* ``sources``    -- readers and writers: table folders, feed frames, topics,
                    the minute-metric store.
* ``functions``  -- column expressions: JSON decoding and encoding, time
                    bucketing, byte deltas, domain keys, count maps.
* ``operators``  -- DataFrame-to-DataFrame building blocks: normalisation,
                    canary filters, metric aggregation, rankings, time series,
                    sketches.
* ``plans``      -- whole jobs that read tables and return (and where stated,
                    write) results.
* ``streaming``  -- the same rules run as Structured Streaming queries.
"""

__version__ = "0.1.0"
