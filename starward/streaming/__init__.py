"""Structured Streaming jobs that ingest drop deliveries as they arrive."""

from starward.streaming.ingest import DELIVERY_SCHEMA, DropIngest, IngestPaths

__all__ = ["DELIVERY_SCHEMA", "DropIngest", "IngestPaths"]
