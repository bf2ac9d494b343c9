"""logtide: web access-log analytics as composable Spark DataFrame jobs.

Layers: raw text lines are parsed and deduplicated into the raw layer, typed
into the cleansed layer and published as the curated layer; hourly and daily
aggregates, quality reports, a load-test amplifier and streaming versions of
the jobs are built on top.  Every operator is a ``DataFrame -> DataFrame``
function made of native Spark expressions.
"""

__version__ = "0.1.0"
