"""Names for an operator's own columns beside those of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, *names: str) -> tuple[str, ...]:
    """These names, each with as many underscores in front as it takes for no column of the table to have it."""
    taken = {c.lower() for c in table.columns}

    def free(name: str) -> str:
        return name if name.lower() not in taken else free(f"_{name}")

    return tuple(map(free, names))
