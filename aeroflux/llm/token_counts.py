"""Token counts of whole texts without writing the tokens.

Distinct pre-tokens (marked words) go into a trie in sorted order. Each node holds
the forward state of its prefix, computed once for all words that pass through it,
and the node where a word ends gives the word's token count. A branch is dropped as
soon as its last word is in, so only counts stay in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeroflux.llm.pieces import REMEMBERED, PieceModel, forward_states
from aeroflux.llm.text import text_chunks


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``n_pre_tokens`` and ``n_tokens`` of every whole text.

    Null and empty texts have none of either. Repeated rows are counted one by
    one. Nothing is shuffled.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = model.counts
        for chunk in text_chunks(batches):
            split = [model.words(text) for text in chunk.column("text").to_pylist()]
            words = set().union(*split)
            if len(counts) + len(words) > REMEMBERED:
                for word in counts.keys() - words:
                    del counts[word]
            counts.update((word, states[-1].count) for word, states in forward_states(model, words.difference(counts)))
            n_tokens = [sum(map(counts.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(np.array([len(w) for w in split], np.int64)),
                 pa.array(np.array(n_tokens, np.int64))], names=["doc_id", "n_pre_tokens", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_pre_tokens long, n_tokens long")
