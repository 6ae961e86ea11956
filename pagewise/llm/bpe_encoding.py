"""Encode document texts as token ids, and decode ids, with a byte-pair tokenizer file."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from pagewise.llm.arrow_text import map_batches, map_texts
from pagewise.llm.bpe_automaton import tokenizer


def encode_documents(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ids (array of int) of each document; null and empty texts have no ids.

    ``tokenizer_file`` is read by the caller's process alone and sent to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(part: pa.RecordBatch) -> dict:
        codes = tokenizer(definition.value)
        ids = [codes.encode(text or "") for text in part.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))}

    return map_texts(docs, encode, "ids array<int>", keep=keep)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (with a column ids) plus a column decoded: the token strings with a space between them.

    Null ids give null. ``encoded`` must not have a column decoded.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    step = 256

    def decode(batches):
        codes = tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                texts = [None if ids is None else codes.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    return map_batches(encoded, decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
