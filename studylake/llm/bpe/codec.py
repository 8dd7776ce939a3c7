"""Encode text columns as token IDs and decode them back, in a single pass without a shuffle.

Each row is processed independently and in full: duplicate rows produce identical results, and empty
input produces empty output. Existing columns are preserved unless the output column overwrites one.
The tokenizer is broadcast, and its size depends only on the vocabulary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from studylake.functions.columns import quoted
from studylake.llm.bpe.vocabulary import Tokenizer
from studylake.llm.tasks import add_columns


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    output: str = "token_ids",
    verify: bool = False,
) -> DataFrame:
    """Add a column of token IDs without inserting special tokens. Null text yields an empty array.
    With ``verify``, the job fails unless the IDs decode back to the original text."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        ids = encode_texts(tokenizer_bc.value, texts)
        if verify and decode_ids(tokenizer_bc.value, ids) != texts.to_pylist():
            raise ValueError(
                f"{tokenizer_bc.value.version} does not decode what it has encoded"
            )
        return [ids]

    return add_columns(df, text_column, encode_batch, f"{quoted(output)} array<int>")


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_column: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Add a column of decoded text, including special tokens. Null arrays yield empty strings,
    null and unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return add_columns(
        df,
        ids_column,
        lambda ids: [decode_ids(tokenizer_bc.value, ids)],
        f"{quoted(output)} string",
    )


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode one Arrow batch as in :func:`encode`, for tasks that consume the IDs directly."""
    encoded = [tokenizer.encode(text) for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), "<i4"))


def decode_ids(tokenizer: Tokenizer, id_arrays: pa.ListArray) -> list[str]:
    """Decode one Arrow batch as in :func:`decode`."""
    labels = pa.array(tokenizer.automaton.labels, pa.binary())
    ids = id_arrays.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(labels)))
    token_bytes = labels.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
    offsets = np.cumsum([0, *pc.list_value_length(id_arrays).fill_null(0).to_numpy()])
    text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
    return [text.decode(errors="replace") for text in text_bytes.to_pylist()]
