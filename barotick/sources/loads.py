"""Load identifiers for idempotent writes."""

from typing import NamedTuple


class Load(NamedTuple):
    """An idempotency key for a write: a writer ID and a monotonically increasing sequence number."""

    writer: str
    number: int = 0

    @classmethod
    def named(cls, name: str | None) -> "Load | None":
        """Return a one-off load identified by ``name``, or None if no name is given."""
        return cls(name) if name else None

    def __str__(self) -> str:
        return f"{self.writer}/{self.number}"
