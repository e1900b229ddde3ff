"""Adding one computed column to documents in a single pass over their texts."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.shipping import ship_package
from flowguard.llm.spans import text_runs


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame is called so in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_column(documents: DataFrame, text: str, into: str, kind: str, prepare: Callable,
                     keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of documents (all, if not given) and the column ``into`` of type ``kind``.

    ``prepare()`` runs once in each task and returns a function of (bytes, offsets), the texts of
    one run laid end to end, that returns an Arrow array with a value for each text. A null text
    counts as empty. There is no shuffle; a lost task is simply run again.
    """
    ship_package(documents.sparkSession)
    keep = documents.columns if keep is None else keep
    if into in keep:
        raise ValueError(f"documents have a column {into} already")
    schema = documents.select(*keep, F.lit(None).cast(kind).alias(into)).schema

    def mapped(batches):
        measure = prepare()
        for batch in batches:
            kept = [batch.column(c) for c in keep]
            for rows, data, offsets in text_runs(batch.column(text)):
                part = [c.slice(rows.start, rows.stop - rows.start) for c in kept]
                yield pa.RecordBatch.from_arrays([*part, measure(data, offsets)], names=[*keep, into])

    return documents.select(*dict.fromkeys([*keep, text])).mapInArrow(mapped, schema)
