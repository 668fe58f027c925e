"""Write documents as token ids in compact files, and read them back.

Ids are stored in ascending order of document, in chunks of whole documents. A
chunk's ids are cut into blocks of a fixed size, and each block is transposed:
first the lowest byte of every id, then the next, and so on (or plane by plane of
single bits). Bytes of one plane are alike, so each plane is compressed by itself;
planes that hold only zeros nearly vanish.

A folder of token files holds two Parquet tables:

* ``ids``, one row for each chunk of about one block, or one long document: ``part`` and ``first`` (the file part that it is
  in, and how many ids of the part come before it), its ``doc_ids`` with their
  ``lengths``, and the compressed planes of its ``blocks``. Parquet keeps the least
  and greatest values of ``part`` and ``first``, so chunks can be found without
  reading the others.
* ``parts``, one row for each part: ``part``, and ``start``, the number of ids in
  all parts before it.

Spark writes both, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroflux.llm.text import text_chunks, utf8_bytes

BLOCK_IDS = 1 << 16
ID_BYTES = 4
# Text that is encoded at once. A longer document is still taken whole.
CHUNK_BYTES = 4 << 20
# Words or texts that the tokenizer gets at once; it needs far more memory than they do.
ENCODED_AT_ONCE, LINES_AT_ONCE = 1 << 4, 1 << 10
# Encoded words that a process remembers, about 80 MB.
REMEMBERED = 1 << 19

CHUNK_SCHEMA = ("part int, first long, n_ids long, doc_ids array<long>, lengths array<long>,"
                " blocks array<array<binary>>")

_PLAIN = re.compile(r" ?\S+").fullmatch
_SPACE, _ALNUM, _PUNCTUATION = (np.isin(np.arange(256), list(b)) for b in (
    b" \t\n\v\f\r", (string.ascii_letters + string.digits).encode(), string.punctuation.encode()))


def _encodes_by_word(description: dict) -> bool:
    """Whether a tokenizer never joins a word with the white space after it.

    That holds for byte-level vocabularies that split texts in the usual way and
    change nothing before that.
    """
    before = description.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not description.get("normalizer") and not description.get("truncation") and not description.get("padding")
            and description["model"].get("type") == "BPE" and not description["model"].get("dropout")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                        for t in description.get("added_tokens", ())))


def _words(data: np.ndarray, bounds: np.ndarray, punctuation: bool) -> np.ndarray:
    """Where the words of some texts start, each with the white space in front of it.

    Such words are encoded alike wherever they stand. With ``punctuation``, what follows
    a letter or digit is a word of its own, which makes for fewer different ones.
    """
    before, after = data[:-1], data[1:]
    # A few white-space characters outside ASCII go together with white space after them. They
    # end in C2 85 or C2 A0, or have three bytes of which the first is E1, E2 or E3.
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    apart = ~_SPACE[before] & (before != 0x85) & (before != 0xA0)
    apart[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    apart &= _SPACE[after]
    if punctuation:
        apart |= _ALNUM[before] & _PUNCTUATION[after]
    first[1:-1] |= apart
    return np.flatnonzero(first[:-1])


@functools.lru_cache(maxsize=1)  # the tasks of a process share it, and the words that it remembers
def text_encoder(tokenizer: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from a column of texts to all their ids, and the bounds of each text in them.

    ``tokenizer`` is the content of a tokenizer file. Where its kind allows that,
    each distinct word goes through it once, together with the white space before it.
    Null texts are empty.
    """
    encode, description = Tokenizer.from_str(tokenizer), json.loads(tokenizer)

    def encoded(texts: list[str]) -> Iterator[bytes]:
        for k in range(0, len(texts), ENCODED_AT_ONCE):
            for e in encode.encode_batch_fast(texts[k:k + ENCODED_AT_ONCE], add_special_tokens=False):
                yield array("I", e.ids).tobytes()

    def whole(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = list(encoded([text or "" for text in column.to_pylist()]))
        return np.frombuffer(b"".join(ids), np.uint32), np.cumsum([0, *(len(i) // ID_BYTES for i in ids)])

    if not _encodes_by_word(description):
        return whole
    known: dict[bytes, bytes] = {}
    line_feed = encode.encode("\n", add_special_tokens=False).ids

    def encoded_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each has."""
        # Plain words go through the tokenizer as lines of longer texts: the line feed
        # between two of them is a token of its own. That saves most calls.
        plain = np.array([_PLAIN(word) is not None for word in words], bool) & (len(line_feed) == 1)
        lines = [words[k] for k in np.flatnonzero(plain)]
        texts = ["\n".join([*lines[k:k + LINES_AT_ONCE], ""]) for k in range(0, len(lines), LINES_AT_ONCE)]
        ids = np.frombuffer(b"".join(encoded(texts)), np.uint32)
        ends = np.flatnonzero(ids == line_feed[0])
        others = list(encoded([words[k] for k in np.flatnonzero(~plain)]))
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(ends, prepend=-1) - 1
        sizes[~plain] = [len(i) // ID_BYTES for i in others]
        out, of_plain = np.empty(sizes.sum(), np.uint32), np.repeat(plain, sizes)
        out[of_plain], out[~of_plain] = np.delete(ids, ends), np.frombuffer(b"".join(others), np.uint32)
        return out, sizes

    special = [t["content"].encode() for t in description.get("added_tokens", ())]

    def by_word(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        content = data.tobytes()
        starts = _words(data, bounds, punctuation=not any(s in content for s in special))
        ends = pa.py_buffer(np.append(starts, len(data)))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(content)]).dictionary_encode()
        distinct, at = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        ids = list(map(known.get, distinct))
        new = [k for k, i in enumerate(ids) if i is None]
        if len(known) + len(new) > REMEMBERED:
            for word in known.keys() - set(distinct):
                del known[word]
        new_ids, new_sizes = encoded_words([distinct[k].decode() for k in new])
        new_ends = np.cumsum(new_sizes)
        new_bytes, cuts = new_ids.tobytes(), [0, *(ID_BYTES * new_ends).tolist()]
        known.update((distinct[k], new_bytes[a:b]) for k, a, b in zip(new, cuts, cuts[1:]))
        # Lay out the ids of each word's distinct form; those of new words stand behind the others.
        old_ids = np.frombuffer(b"".join(i for i in ids if i), np.uint32)
        sizes = np.array([len(i) // ID_BYTES if i else 0 for i in ids], np.int64)
        starts_at = np.cumsum(sizes) - sizes
        sizes[new], starts_at[new] = new_sizes, len(old_ids) + new_ends - new_sizes
        n, first = sizes[at], starts_at[at]
        total = np.concatenate(([0], np.cumsum(n)))
        out = np.concatenate((old_ids, new_ids))[np.arange(total[-1]) + np.repeat(first - total[:-1], n)]
        return out, total[np.searchsorted(starts, bounds)]

    return by_word


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed byte planes of a block of ids, lowest first, or its bit planes."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
    planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0) if bits else planes
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.ascontiguousarray(plane)) for plane in planes.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes], axis=1)
    if len(planes) > ID_BYTES:
        rows = np.packbits(np.unpackbits(rows, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").ravel()


def _chunk(part: int, first: int, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, bits: bool) -> pa.RecordBatch:
    blocks = [to_planes(ids[k:k + BLOCK_IDS], bits) for k in range(0, len(ids), BLOCK_IDS)]
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
         pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(bounds)], pa.list_(pa.int64())),
         pa.array([blocks], pa.list_(pa.list_(pa.binary())))],
        names=["part", "first", "n_ids", "doc_ids", "lengths", "blocks"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False) -> None:
    """Encode every whole text, add ``end_id`` to each, and write the ids to the new folder ``path``.

    ``docs`` has whole-number ``doc_id`` and ``text``; ``tokenizer`` is the content of
    a tokenizer file. Documents come in ascending order of ``doc_id``, null ids first;
    rows with equal ids are ordered by a hash of their text. Null and empty texts have
    the end id only. With ``bits``, blocks are stored in bit planes instead of byte planes.

    Texts are shuffled once, into ranges of ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and every thread keeps memory
        to_ids, first = text_encoder(shared.value), 0
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            ids, bounds = to_ids(chunk.column("text"))
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            # A stored chunk begins with the first document after each multiple of the block size.
            cuts = [0, *(np.flatnonzero(np.diff(bounds[:-1] // BLOCK_IDS)) + 1), chunk.num_rows]
            for a, b in itertools.pairwise(cuts):
                own = ids[bounds[a]:bounds[b]]
                yield _chunk(chunk.column("part")[0].as_py(), first, chunk.column("doc_id")[a:b], own, bounds[a:b + 1], bits)
                first += len(own)

    order = ["doc_id", "hash"]
    ranges = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("hash"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    ranges.mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "none").parquet(f"{path}/ids")
    sizes = spark.read.parquet(f"{path}/ids").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    sizes.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document in a folder of token files.

    ``start`` is the number of ids of all documents before it; ``ids`` are 32 bits
    each, low byte first (``numpy.frombuffer(ids, "<u4")``), the end id included.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_ids, doc_ids, lengths, blocks = (batch.column(c)[row].as_py() for c in ("start", "n_ids", "doc_ids", "lengths", "blocks"))
                ids = b"".join(from_planes(planes, min(BLOCK_IDS, n_ids - k * BLOCK_IDS)).tobytes() for k, planes in enumerate(blocks))
                bounds = np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + bounds[:-1]),
                     pa.array([ids[ID_BYTES * a:ID_BYTES * b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/ids").join(spark.read.parquet(f"{path}/parts"), "part")
    return chunks.select((F.col("start") + F.col("first")).alias("start"), "n_ids", "doc_ids", "lengths", "blocks").mapInArrow(
        decode, "doc_id long, start long, ids binary")
