"""cellnest: turn flat relational snapshots into nested, keyed change events on Spark.

The library reads typed feeds (files, catalog tables or raw landed CSV lines),
filters them at run time, wraps attributes as change cells, nests child rows
under their parents, adds a versioned event header and writes the result to
Parquet, catalog tables or a message topic.  Data checks (row reconciliation,
dataset differences, schema validation) are distributed DataFrame jobs too.

Every operator is a plain ``Column -> Column`` or ``DataFrame -> DataFrame``
function built from Spark SQL built-ins, so Catalyst can push filters, prune
columns and pick join strategies.
"""

__version__ = "0.1.0"
