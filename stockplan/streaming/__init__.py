"""Structured Streaming versions of the event jobs: file sources, exactly-once sinks and
per-key state kept in the checkpoint."""
