"""Edit point payloads with a function of the caller's own.

Nothing is known about the function, so each change has to see the result of the one
before it. Changes are therefore dealt out by key and sorted by their number, and a task
runs through them in batches with nothing but the current key's payload in hand. Memory
stays flat however many changes one key has; its changes take one task, since only their
order defines the result. Points without changes never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from searchkin.functions.vectors import DIM, vector_key
from searchkin.operators.edits import split_changes

Payload = dict[str, Any]


def edit_by_function(points: DataFrame, changes: DataFrame, edit: Callable[[Payload | None, Payload], Payload | None], dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """Apply ``edit(payload, change)`` for every change, in ascending ``change_id``; returns ``(result, rejected)``.

    ``points`` has one row per ``vector``, and its other columns are the payload. ``edit``
    gets the key's current payload (None if the key is absent) and the change, both as
    dictionaries, and returns the new payload. None removes the key or leaves it absent.
    Rows repeating a ``change_id`` count once. ``rejected`` lists the changes with an
    invalid vector. The function must be picklable and give the same result each time.
    """
    valid, rejected = split_changes(changes, dim)
    points = points.withColumn("key", vector_key("vector", dim)).drop("vector")
    payload = [c for c in points.columns if c != "key"]
    touched = valid.select("key").distinct()
    stored = points.join(touched, "key", "left_semi").select("key", F.struct(*payload).alias("payload"))
    steps = valid.select("key", "change_id", F.struct(*changes.columns).alias("change")).unionByName(stored, allowMissingColumns=True)
    out = points.select(F.col("key").alias("vector"), *payload).schema
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, current, done = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if current is not None:
                        done.append({"vector": key, **current})
                    key, current = row["key"], None
                current = row["payload"] if row["change"] is None else edit(current, row["change"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
                done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"vector": key, **current}], schema=arrow)

    # The stored payload has no change_id, so it comes first.
    edited = steps.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("change_id")).mapInArrow(run, out)
    untouched = points.join(touched, "key", "left_anti").select(F.col("key").alias("vector"), *payload)
    return untouched.unionByName(edited), rejected
