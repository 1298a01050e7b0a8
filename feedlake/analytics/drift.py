"""Schema drift detection for the undocumented feed: which JSON paths appear, and when."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_drift(documents: DataFrame) -> DataFrame:
    """Return the row count and the first and last ``received_at`` for each path and JSON type in the ``body`` objects.

    Paths join keys with ``.`` and append ``[]`` for array elements. No built-in function traverses JSON with an unknown
    schema, so each Arrow batch is pre-aggregated in Python; Spark merges the partial results, a few hundred rows each.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def extract_path_types(
        body: str | None, decoder: json.JSONDecoder
    ) -> set[tuple[str, type]]:
        try:
            document = decoder.decode(body or "")
        except (ValueError, RecursionError):
            return set()
        path_types = set()
        stack = list(document.items()) if isinstance(document, dict) else []
        while stack:
            path, value = stack.pop()
            path_types.add((path, type(value)))
            if isinstance(value, dict):
                stack += [(f"{path}.{name}", member) for name, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
        return path_types

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        for batch in batches:
            times_by_path_type = {}
            for body, received_at in zip(
                batch["body"].to_pylist(), batch["at"].to_pylist(), strict=True
            ):
                for path_type in extract_path_types(body, decoder):
                    times_by_path_type.setdefault(path_type, []).append(received_at)
            rows = [
                (
                    path.encode(errors="replace").decode(),
                    type_names[value_type],
                    len(times),
                    min(times),
                    max(times),
                )
                for (path, value_type), times in times_by_path_type.items()
            ]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows, strict=True)),
                    ["path", "json_type", "rows", "first", "last"],
                )

    return (
        documents.select("body", F.unix_micros("received_at").alias("at"))
        .mapInArrow(
            aggregate_batches,
            "path string, json_type string, rows long, first long, last long",
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("rows").alias("results"),
            F.timestamp_micros(F.min("first")).alias("first_seen_at"),
            F.timestamp_micros(F.max("last")).alias("last_seen_at"),
        )
    )
