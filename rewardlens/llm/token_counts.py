"""Token counts of documents: every word's pairs are joined in step, and the symbols left are counted."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rewardlens.llm.chunks import encoder, slices


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether the tokens exceed ``limit``.

    ``tokenizer`` is a byte-level tokenizer file that every worker can open. One row comes back for each
    input row, repeated rows and rows with a NULL id included; a NULL text has no bytes and no tokens.
    Special tokens are not added, but counted as one where a text spells them out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            tokens = pa.array(encoder(tokenizer).counts(texts), pa.int64())
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.record_batch([ids, sizes, tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
