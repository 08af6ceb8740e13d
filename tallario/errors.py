"""Exception types that callers are expected to handle separately."""

from __future__ import annotations

from collections.abc import Sequence


class MissingColumnsError(ValueError):
    """A table or file is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.source = source
        self.columns = tuple(columns)


class CorruptTableError(OSError):
    """A published copy of a table exists but cannot be read in full."""


class TrainingDataError(ValueError):
    """The model cannot be fitted on the training data, for example because a class is missing."""
