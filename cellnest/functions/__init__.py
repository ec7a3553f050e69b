"""Column-level building blocks (pure ``Column -> Column`` helpers)."""

from cellnest.functions.cells import inserted, packed, tagged

__all__ = ["inserted", "packed", "tagged"]
