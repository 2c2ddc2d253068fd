"""Structured Streaming jobs over the counter feed as it lands.

The readings arrive as Parquet files in a landing folder, one or more files
per arrival batch.  Each stream reads that folder with the declared schema,
keeps its progress (and any state) in a checkpoint folder, and writes every
micro-batch's output so that replaying a micro-batch after a failure
rewrites the same files instead of adding to them.  Streams can run
continuously or be started on a schedule with ``availableNow`` triggers
(:func:`flowmart.streaming.runner.process_available`), which picks up
exactly the files that landed since the last run.
"""
