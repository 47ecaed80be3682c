"""New columns worked out from each row's text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.words import texts


def add_from_text(
    rows: DataFrame, column: str, added: dict[str, tuple[str, pa.DataType]], start: Callable[[], Callable[[bytes], tuple]]
) -> DataFrame:
    """Add columns to ``rows`` that depend on the text in ``column`` alone.

    ``added`` gives the SQL and Arrow type of each new column.  ``start`` runs once in every
    task and returns the function from a UTF-8 text to the new values; a null is an empty text.
    Input columns named like a new one are replaced; all others stay, whatever their names.
    """
    kept = [c for c in rows.columns if c.lower() not in added or c == column]
    inner = [f"c{i}" for i in range(len(kept))]
    source = inner[kept.index(column)]
    plain = rows.select(*(F.col(f"`{c}`").alias(i) for c, i in zip(kept, inner)))
    schema = plain.limit(0).select("*", *(F.lit(None).cast(sql).alias(f"new_{n}") for n, (sql, _) in added.items())).schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            found = [of_text(t) for t in texts(batch[source])]
            new = [pa.array([f[i] for f in found], kind) for i, (_, kind) in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return plain.mapInArrow(compute, schema).select(
        *(F.col(i).alias(c) for c, i in zip(kept, inner)), *(F.col(f"new_{n}").alias(n) for n in added)
    )
