"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job returns a ``DataStreamWriter``. Pass it to ``run_available_now`` to process the available data and stop,
or call ``start`` to keep it running. Jobs resume from their checkpoints without losing or duplicating rows; a
checkpoint and its target tables must be managed together.

Trips can arrive months late and must not be dropped, so no job sets a watermark. State is therefore kept in
tables rather than the state store, and each micro-batch reads existing data only for the days it affects.
"""
