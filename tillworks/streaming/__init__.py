"""Structured Streaming jobs that incrementally update tables as records arrive.

Records can be months late and files can arrive out of order, so no job uses a watermark, which would drop
late data. Aggregations use Spark's state store. Deduplication and stream-stream joins keep their state in
tables, for the reasons given in the `memory` module.
"""
