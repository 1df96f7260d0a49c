"""Entropy-coded files of token ids, in order of document id.

``path/frequencies`` holds one table of token frequencies that all blocks share;
``path/blocks`` holds the files.  A file is a run of blocks, each with up to
``BLOCK_IDS`` ids, the place of its first id in the whole corpus, and the
documents that it holds parts of.  Blocks are decoded independently; files and,
inside a block, checkpoints allow for parallel reading.  File names follow the
order of the documents.

Every document ends with the id ``end_id``.  A null text counts as an empty one.
Documents without an id come first; equal ids are put in order of their text.
An empty table gives no documents.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.binary_files import read_binary, write_binary
from hearth.llm.common import documents, text_slices
from hearth.llm.rans import Frequencies, decode, encode
from hearth.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
BLOCK_IDS = 1 << 20
#: Bytes of text that are encoded at once; the more, the fewer pieces are looked up twice.
TEXT_AT_ONCE = 1 << 23
#: Bytes of text pieces and their ids that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 1 << 26
WORDS_AT_ONCE = 100
#: How the models of byte-level tokenizers write each byte, a space and the end of a line.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHERS = sorted({*range(0x100)}.difference(PRINTED))
WRITTEN = "".join(chr(byte if byte in PRINTED else 0x100 + OTHERS.index(byte)) for byte in range(0x100))
SPACE, LINE_END = WRITTEN[0x20], WRITTEN[0x0A]
#: Words of Latin letters after a space or an end of line.
WORD = "^[ \n][A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u027f]{2,}$"
#: Kinds of bytes in UTF-8.  ``UNSURE`` may end a white space, ``SOLID`` doesn't; ``LATIN``
#: begins a letter unless a multiplication or division sign (0x97, 0xB7) may follow.
UNSURE, SOLID, LETTER, DIGIT, MARK, WHITE, LATIN = range(7)


def _kind(byte: int) -> int:
    if byte >= 0x80:
        may_end_white = byte <= 0x8A or byte in (0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
        return LATIN if 0xC3 <= byte <= 0xC9 else UNSURE if may_end_white else SOLID
    char = chr(byte)
    return (LETTER if char.isalpha() else DIGIT if char.isdigit() else WHITE if char in " \n"
            else SOLID if char == "'" else MARK if char.isprintable() else UNSURE)


KINDS = bytes(map(_kind, range(0x100)))
#: Whether a text may be cut between two kinds of bytes (8 times the first, plus the second).
CUTS = bytes(a not in (UNSURE, WHITE) and b == WHITE or a != b and {a, b} <= {LETTER, DIGIT, MARK}
             for a in range(32) for b in range(8))
SEPARATOR = "\n"
#: Place of the first id, number of documents, bytes of coded ids.
HEAD = "<QII"
#: What a block tells of a document: its id, whether it has one, how many ids of
#: it are in the block, and whether it ends there.
PART = np.dtype([("doc_id", "<i8"), ("known", "?"), ("ids", "<u4"), ("ends", "?")])


def _pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of texts in UTF-8, and the place of each text's first piece and of the end."""
    content = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    kinds = np.frombuffer(bytearray(content.translate(KINDS)), np.uint8)
    latin = np.flatnonzero(kinds[:-1] == LATIN)
    after = np.frombuffer(content, np.uint8)[latin + 1]
    latin = latin[(after != 0x97) & (after != 0xB7)]
    kinds[latin] = kinds[latin + 1] = LETTER
    cut = np.ones(len(content) + 1, bool)
    cut[1:-1] = np.frombuffer((kinds[:-1] * 8 + kinds[1:]).tobytes().translate(CUTS), bool)
    cut[bounds] = True
    places = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(places) - 1,
                                   [None, pa.py_buffer(places), pa.py_buffer(content)])
    return pieces, np.searchsorted(places, bounds)


def _packed(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Ids as bytes, a value from each start to the next."""
    places = np.append(starts, len(ids)).astype(np.int64) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(starts),
                                 [None, pa.py_buffer(places), pa.py_buffer(ids.astype("<u4"))])


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    ``shared`` is plain data (``json``: the tokenizer), which a Python worker
    keeps from task to task along with what is remembered in it.

    Byte-level tokenizers never join letters, digits and marks, nor any of them and
    the white space after it.  For them, texts are cut there, and each distinct piece
    is encoded once and then remembered.  Apostrophes stay with what is around them.
    """

    def __init__(self, shared: dict):
        # Tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        if "tokenizer" not in shared:
            settings = json.loads(shared["json"])
            before = settings["pre_tokenizer"] or {}
            shared["by_piece"] = (settings["normalizer"] is None and before.get("type") == "ByteLevel"
                                  and before.get("use_regex", True)
                                  and not before.get("add_prefix_space", True))
            shared["special"] = [token["content"] for token in settings["added_tokens"]]
            shared["tokenizer"] = Tokenizer.from_str(shared["json"])
            # The same model for words that are written its way already.
            shared["words"] = Tokenizer(shared["tokenizer"].model)
            shared["words"].pre_tokenizer = Split(
                Regex(f"{LINE_END}|{SPACE}?[^{SPACE}{LINE_END}]+"), "isolated")
            vocabulary = shared["tokenizer"].get_vocab()
            shared["first"] = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
            shared["first"][[i for token, i in vocabulary.items()
                             if token.startswith(SPACE) or token == LINE_END]] = True
            shared["known"] = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.shared = shared
        self.tokenizer = shared["tokenizer"]
        self.words = shared["words"]
        self.by_piece: bool = shared["by_piece"]
        self.special: list[str] = shared["special"]
        self.first: np.ndarray = shared["first"]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _words(self, words: list[str]) -> pa.Array:
        """The ids of Latin words, each with the end of line or else the space before it.

        Many are encoded as one text; a new word begins where an id stands for an end of
        line, or for a space and what follows it.
        """
        texts = [(" " + " ".join(words[begin:begin + WORDS_AT_ONCE])).replace(" \n", "\n")
                 for begin in range(0, len(words), WORDS_AT_ONCE)]
        found = self.words.encode_batch_fast(
            [codecs.charmap_decode(text.encode(), "strict", WRITTEN)[0] for text in texts],
            add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(x.ids, np.uint32) for x in found]])
        starts = np.flatnonzero(self.first[ids])
        if len(starts) != len(words):
            return pa.array(self._encode([word if word[0] == "\n" else " " + word for word in words]),
                            pa.large_binary())
        return _packed(ids, starts)

    def _learn(self, new: pa.Array) -> pa.Array:
        """The ids of new pieces."""
        plain = pc.match_substring_regex(new, WORD)
        words = self._words(pc.utf8_ltrim(new.filter(plain), " ").to_pylist())
        others = pa.array(self._encode(new.filter(pc.invert(plain)).to_pylist()), pa.large_binary())
        is_word = plain.to_numpy(zero_copy_only=False)
        places = np.where(is_word, np.cumsum(is_word) - 1, len(words) + np.cumsum(~is_word) - 1)
        return pa.concat_arrays([words, others]).take(pa.array(places))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        whole = [not self.by_piece or any(x in text for x in self.special) for text in texts]
        pieces, bounds = _pieces([b"" if alone else text.encode()
                                  for text, alone in zip(texts, whole, strict=True)])
        known, ids = self.shared["known"]
        if known.nbytes + ids.nbytes > REMEMBERED_BYTES:
            known, ids = known[:0], ids[:0]
        # Known pieces come first and so keep their places.
        found = pa.concat_arrays([known, pieces]).dictionary_encode()
        ids = pa.concat_arrays([ids, self._learn(found.dictionary[len(known):])])
        self.shared["known"] = found.dictionary, ids
        _, places, content = ids.take(found.indices[len(known):]).buffers()
        places = np.frombuffer(places, np.int64)[bounds].tolist()
        rest = iter(self._encode([text for text, alone in zip(texts, whole, strict=True) if alone]))
        return [next(rest) if alone else content[a:b].to_pybytes()
                for alone, (a, b) in zip(whole, pairwise(places), strict=True)]


def _block(parts: list[tuple], ids: list[bytes], part: int, number: int) -> dict:
    # All first bytes of the ids, then all second ones and so on, compress best.
    raw = np.frombuffer(b"".join(ids), np.uint8).reshape(-1, 4)
    return {"part": part, "number": number, "size": len(raw),
            "documents": np.array(parts, PART).tobytes(),
            "ids": zstandard.ZstdCompressor(1).compress(raw.T.tobytes())}


BLOCK_FIELDS = "part int, number int, size long, documents binary, ids binary"
BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("size", pa.int64()),
                          ("documents", pa.binary()), ("ids", pa.binary())])


def tokenized_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of ids, in order inside each partition; partitions are in order too."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"json": file.read()})
    end = struct.pack("<I", end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, number = Encoder(shared.value), TaskContext.get().partitionId(), 0
        parts, held, room = [], [], BLOCK_IDS
        for batch in batches:
            for some in text_slices(batch, TEXT_AT_ONCE):
                texts = [text or "" for text in some.column("text").to_pylist()]
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(texts),
                                       strict=True):
                    ids += end
                    place = 0
                    while place < len(ids):
                        piece = ids[place:place + 4 * room]
                        place += len(piece)
                        room -= len(piece) // 4
                        held.append(piece)
                        parts.append((doc_id or 0, doc_id is not None, len(piece) // 4,
                                      place == len(ids)))
                        if not room:
                            yield pa.RecordBatch.from_pylist([_block(parts, held, part, number)],
                                                             BLOCK_SCHEMA)
                            parts, held, room, number = [], [], BLOCK_IDS, number + 1
        if parts:
            yield pa.RecordBatch.from_pylist([_block(parts, held, part, number)], BLOCK_SCHEMA)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(tokenize, BLOCK_FIELDS))


def _ids(packed: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel()


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for packed in batch.column("ids"):
            more = np.bincount(_ids(packed))
            if len(more) > len(counts):
                counts, more = more, counts
            counts[:len(more)] += more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())],
                                     names=["id", "n"])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with the tokenizer file into the new folder ``path``."""
    spark = docs.sparkSession
    # Kept on disk with its partitions' order; what is lost is computed again.
    blocks = tokenized_blocks(docs, tokenizer, end_id).persist(StorageLevel.DISK_ONLY)
    # At most one row per token of the vocabulary, and one per partition.
    counts = (blocks.select("ids").mapInArrow(_count_ids, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    table = Frequencies.from_counts(counts["id"].to_numpy(), counts["n"].to_numpy())
    sizes = dict(blocks.groupBy("part").agg(F.sum("size")).collect())
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part] = total
        total += sizes[part]
    shared = spark.sparkContext.broadcast((table.to_bytes(), starts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, starts = shared.value
        frequencies, place = Frequencies.from_bytes(content), None
        for batch in batches:
            for part, packed, held in zip(*(batch.column(x) for x in ("part", "ids", "documents")),
                                          strict=True):
                place = starts[part.as_py()] if place is None else place
                ids, held = _ids(packed), held.as_py()
                coded = encode(ids, frequencies)
                block = struct.pack(HEAD, place, len(held) // PART.itemsize, len(coded)) + held + coded
                place += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])

    write_binary(spark.createDataFrame([(table.to_bytes(),)], "content binary").coalesce(1),
                 "content", f"{path}/frequencies", SEPARATOR)
    write_binary(blocks.mapInArrow(pack, "block binary"), "block", f"{path}/blocks", SEPARATOR)
    blocks.unpersist()


def _documents(content: bytes, table: Frequencies) -> Iterator[tuple[int | None, int, bytes]]:
    """Id, place of the first token and token ids of each document in a file."""
    at, held, start = 0, [], None
    while at < len(content):
        place, n, size = struct.unpack_from(HEAD, content, at)
        at += struct.calcsize(HEAD)
        parts = np.frombuffer(content, PART, n, at)
        at += n * PART.itemsize
        raw = decode(content[at:at + size], table).astype("<u4").tobytes()
        at += size + len(SEPARATOR)
        begin = 0
        for doc_id, known, ids, ends in parts.tolist():
            start = place + begin // 4 if start is None else start
            held.append(raw[begin:begin + 4 * ids])
            begin += 4 * ids
            if ends:
                yield doc_id if known else None, start, b"".join(held)
                held, start = [], None


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids before it, ``ids`` are its little-endian
    unsigned 32-bit integers.
    """
    tables = [row["content"] for row in read_binary(spark, f"{path}/frequencies").collect()]
    shared = spark.sparkContext.broadcast(bytes(tables[0]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies.from_bytes(shared.value)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in _documents(content.as_py(), table):
                    rows.append(row)
                    size += len(row[2])
                    if size > 4 * BLOCK_IDS:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, y.type) for x, y in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, y.type) for x, y in zip(zip(*rows), schema)], schema=schema)

    return read_binary(spark, f"{path}/blocks").mapInArrow(
        unpack, "doc_id long, start long, ids binary")


def encoded_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and list their documents as read back."""
    path = new_work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids in the token files."""
    return encoded_documents(documents(spark, data_dir).select("doc_id", "text"))
