"""Jobs: declarative plans that wire sources, operators and sinks together.

Each public function taking ``(spark, root)`` reads the feed tables stored as
``<root>/<table>.parquet`` and returns the job's result as a DataFrame.
"""
