"""Structured Streaming: incremental export of new visits."""

from ehrspark.streaming.incremental import (export_batch, extract_incremental,
                                            read_incremental_output, visit_stream)

__all__ = ["export_batch", "extract_incremental", "read_incremental_output", "visit_stream"]
