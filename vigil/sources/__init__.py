"""Readers, ingest, outcome attachment, exports, retention and sinks."""

from vigil.sources.tables import (
    SCREENING_FEATURES,
    ZERO_MEANS_MISSING,
    parse_log,
    read_log,
    read_scoring_log,
    read_table,
)

__all__ = [
    "SCREENING_FEATURES",
    "ZERO_MEANS_MISSING",
    "parse_log",
    "read_log",
    "read_scoring_log",
    "read_table",
]
