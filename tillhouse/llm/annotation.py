"""Annotate documents with columns computed by NumPy in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import iter_batch_slices
from tillhouse.llm.frames import with_fields
from tillhouse.llm.memory import release_memory

MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_ROWS = 1024

# The languages for which Spark ships a list of stop words.
STOP_WORD_LANGUAGES = (
    "danish dutch english finnish french german hungarian italian norwegian portuguese russian spanish swedish turkish"
).split()


def load_stop_words(languages: Sequence[str] = STOP_WORD_LANGUAGES) -> list[str]:
    return sorted(
        {
            word
            for language in languages
            for word in StopWordsRemover.loadDefaultStopWords(language)
        }
    )


def annotate(
    df: DataFrame,
    batch_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    input_cols: Sequence[Column | str] = ("text",),
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow arrays of ``input_cols``, without a shuffle.

    The first input column must be text. Each ``batch_fn`` call receives up to about ``max_batch_bytes`` of it.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch.field(0), max_batch_bytes, MAX_BATCH_ROWS
            ):
                annotations = batch_fn(*batch[batch_slice].flatten())
                columns = [
                    pa.array(annotations[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        release_memory()

    return with_fields(
        df,
        F.arrow_udf(annotate_batches, output_schema)(F.struct(*input_cols)),
        output_schema.names,
    )
