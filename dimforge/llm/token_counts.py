"""Token counts of whole texts, without making the tokens."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from dimforge.llm.byte_bpe import count_tokens
from dimforge.llm.words import add_columns


def with_token_counts(docs: DataFrame, definition: str, *, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens that a byte-level BPE tokenizer makes of each text.

    ``definition`` is the content of the tokenizer's JSON file, which has a fixed size and is sent
    to the tasks.  No begin or end tokens are added; a special token's string inside a text is that
    token.  Null and empty texts have 0.  An input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return add_columns(docs, text, "n_tokens long",
                       lambda texts: [pa.array(count_tokens(texts, shared.value), pa.int64())])
