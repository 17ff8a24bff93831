"""Streaming and incremental jobs: state upserts, late-arriving counts,
deduplicating ingest and incremental weekly reports, all replay-safe."""
