"""SentencePiece encoding of whole texts, and decoding.

A marked text is cut wherever no piece of the vocabulary reaches across. Each task
sorts its distinct stretches, which lays them out as the leaves of a trie in
depth-first order, and traverses it: stretches that begin alike share the forward
states of their common prefix.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aeroflux.llm.pieces import MARK, REMEMBERED, PieceModel, forward_states
from aeroflux.llm.text import text_chunks

# Bytes of text, and rows of pieces, that are worked on at once.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 500


def encode_words(model: PieceModel, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
    """Every distinct word with its piece ids."""
    return ((word, model.piece_ids(states)) for word, states in forward_states(model, words))


def text_stretches(model: PieceModel, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The stretches of all marked texts, one after the other, and the bounds of each text in them."""
    marked = [MARK + text.replace(" ", MARK) if text else "" for text in texts.to_pylist()]
    bounds = np.cumsum([0, *map(len, marked)])
    whole = "".join(marked)
    data = whole.encode()
    cut = np.ones(len(whole) + 1, bool)
    cut[1:-1] = model.cuts(whole)
    cut[bounds] = True
    # Bytes of the form 10xxxxxx continue a character.
    starts = np.append(np.flatnonzero(np.frombuffer(data, np.int8) >= -64), len(data))[cut]
    stretches = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return stretches.dictionary_encode(), (np.cumsum(cut) - 1)[bounds]


def decoded_texts(model: PieceModel, pieces: pa.ListArray) -> pa.Array:
    """The text that each array of piece ids stands for; null for a null array."""
    texts = pa.array(model.texts, pa.large_binary()).take(pieces.flatten())
    data, ends = memoryview(texts.buffers()[2] or b""), np.frombuffer(texts.buffers()[1], np.int64)
    bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(pieces), 0).to_pylist()])
    at = ends[texts.offset:][bounds] if len(texts) else bounds
    # The mark in front of every text is not part of it.
    return pa.array([str(data[a + 1:b], "utf-8", "replace") if known else None
                     for a, b, known in zip(at.tolist(), at[1:].tolist(), pieces.is_valid().to_pylist())], pa.string())


def encode_texts(docs: DataFrame, model: PieceModel, column: str = "pieces", decoded: str | None = None) -> DataFrame:
    """Add the SentencePiece ids of each whole text as an integer array column.

    With ``decoded``, a column of that name gets the text that the ids stand for (see
    :func:`decode_pieces`), in the same pass. Existing columns of these names are replaced. Null and empty texts get an
    empty array; repeated rows get equal ones. Nothing is shuffled.
    """
    added = [T.StructField(column, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    docs = docs.drop(*(f.name for f in added))
    names = [*docs.schema.names, *(f.name for f in added)]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.encoded
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            stretches, bounds = text_stretches(model, chunk.column("text"))
            words = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [word for word in words if word not in known]
            if len(known) + len(new) > REMEMBERED:
                for word in known.keys() - set(words):
                    del known[word]
            known.update((word, array("i", ids).tobytes()) for word, ids in encode_words(model, new))
            ids = [known[word] for word in words]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            found = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))).take(stretches.indices)
            ends = np.cumsum(np.append(0, pc.list_value_length(found)))[bounds]
            pieces = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found.flatten())
            yield pa.RecordBatch.from_arrays([*chunk.columns, pieces, *([decoded_texts(model, pieces)] if decoded else [])], names=names)

    return docs.mapInArrow(encode, T.StructType([*docs.schema, *added]))


def decode_pieces(docs: DataFrame, model: PieceModel, column: str = "pieces", output: str = "decoded") -> DataFrame:
    """Add the text that each array of piece ids stands for.

    Decoding gives back every text that was encoded with a vocabulary that has
    byte pieces, except that the word mark itself (U+2581) comes back as a space.
    A null array gives a null text. An existing ``output`` column is replaced.
    """
    docs = docs.drop(output)
    names = docs.schema.names

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, CHUNK_ROWS) for b in batches for k in range(0, b.num_rows, CHUNK_ROWS)):
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded_texts(model, batch.column(column))], names=[*names, output])

    return docs.mapInArrow(decode, T.StructType([*docs.schema, T.StructField(output, T.StringType())]))
