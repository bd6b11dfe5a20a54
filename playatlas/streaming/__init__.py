"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the files that have arrived since its last run, returns its table and stops; with ``interval``
it keeps running instead. Late data is never dropped, so no job uses a watermark. ``sql`` defines the equivalent
final results in DuckDB SQL.
"""
