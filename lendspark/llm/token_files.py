"""Write token ids as grammar-compressed files, and read whole files or single documents back.

A file is a run of blocks, each followed by one line break.  A block holds the
ids of consecutive documents as a grammar (Re-Pair; Larsson and Moffat, 1999):
frequent pairs of neighbouring ids are replaced by new symbols again and
again.  The expansion length of every rule is stored, so that the tokens of
one document can be found and expanded without the rest of its block.
"""

from __future__ import annotations

import re
import struct
import sys
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm._support import stage
from lendspark.session import ship_code, work_dir

MAGIC = b"IDGRAM01"
# Magic, block bytes, tokens; first rule id, rules, symbols, documents, documents without an id.
_HEADER = struct.Struct("<8sQQ5I")
_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_INNER_SPACE = re.compile(r"\s (?!\S)")
_PACK = [struct.Struct(f"<{n}I").pack for n in range(40)]


class CorruptTokenFile(ValueError):
    """A token file is cut short or isn't one."""


class Remembered(dict):
    """Encoded texts by text; a missing one is encoded when it is asked for.

    Every ``limit`` characters, those not asked for since the last time are forgotten.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit, self.held, self.older = encode, limit, 0, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.encode(text)
        if self.held > self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        self[text] = found
        self.held += len(text) + 1
        return found


class ByteLevelEncoder:
    """Ids of texts as the tokenizers library gives them, for a byte-level BPE vocabulary.

    Such a vocabulary splits a text before every space, save within runs of
    blanks, so pieces and the words in them are encoded once and remembered, up
    to twice ``remember`` characters of each.  Texts with a special token or a space
    inside such a run go through the library as a whole.
    """

    def __init__(self, vocabulary_file: str, remember: int = 2_000_000):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(vocabulary_file)
        self.tokenize = self.library.model.tokenize
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # Characters that Python and the library class differently as digits or blanks.
        self.rare = {c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isdecimal() or "\x1c" <= c <= "\x1f"}
        # The library writes each byte as a printable character: its own where it has one, else the next from 256.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.spelling = {b: b if b in printable else next(others) for b in range(256)}
        self.known, self.words = Remembered(self._after_space, remember), Remembered(self._word, remember)

    def _library_ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.spelling)
        ids = [t.id for t in self.tokenize(spelled)]
        return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else np.array(ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if not self.rare.isdisjoint(piece):
            return self._library_ids(piece)
        words = _WORDS.findall(piece)
        if len(words) == 1:
            return self._word(piece)
        # A word with its space is remembered as the piece that it would be on its own.
        return b"".join([self.known[w[1:]] if w[0] == " " and not w[1:2].isspace() and w != " " else self.words[w] for w in words])

    def _after_space(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise KeyError(piece)  # its ids depend on what comes before the space
        return self._piece(" " + piece)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self.special):
            return self._library_ids(text)
        first, *rest = text.split(" ")
        known = self.known
        try:
            return b"".join([self._piece(first), *map(known.__getitem__, rest)])
        except KeyError:
            if _INNER_SPACE.search(text):
                return self._library_ids(text)
        return b"".join([self._piece(first), *(known[p] if p and not p[0].isspace() else self._piece(" " + p) for p in rest)])


def compress(ids: np.ndarray, first_rule: int, least: int = 16, least_gain: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (pairs of symbols; rule ``i`` is symbol ``first_rule + i``) that expand to ``ids``.

    Each pass counts pairs in a hash table and replaces those that occur
    ``least`` times or more; where two of them overlap, the more frequent one
    goes first.  Of pairs that share a slot of the table one is counted, the
    others have to wait for a later pass.  Passes end when one saves less than
    ``least_gain`` of the symbols.
    """
    symbols, rules = ids.astype(np.uint64), [np.empty((0, 2), np.uint32)]
    n_rules, bits = 0, 18
    held = np.zeros(1 << bits, np.uint64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
        held[slot] = pairs
        counted = held[slot] == pairs
        counts = np.bincount(slot[counted], minlength=1 << bits)
        counts[counts < least] = 0
        rank = np.where(counts > 0, counts << bits | np.arange(1 << bits), 0)
        rank = rank[slot] * counted
        around = np.concatenate(([0], rank, [0]))
        at = np.flatnonzero((rank > around[:-2]) & (rank >= around[2:]))
        uses = np.bincount(slot[at], minlength=1 << bits)
        at = at[uses[slot[at]] >= 4]
        if len(at) < max(least_gain * len(symbols), 1):
            break
        used = np.flatnonzero(uses >= 4)
        name = np.zeros(1 << bits, np.uint64)
        name[used] = np.arange(len(used), dtype=np.uint64) + np.uint64(first_rule + n_rules)
        rules.append(np.stack([held[used] >> np.uint64(32), held[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        n_rules += len(used)
        symbols[at] = name[slot[at]]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
    return symbols.astype(np.uint32), np.concatenate(rules)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(symbols) and (ruled := symbols >= first_rule).any():
        at = np.arange(len(symbols)) + np.cumsum(ruled) - ruled
        out = np.empty(len(symbols) + int(ruled.sum()), np.uint32)
        out[at] = symbols
        pairs = rules[symbols[ruled] - first_rule]
        out[at[ruled]], out[at[ruled] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def expand_all(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """Like :func:`expand`, for many symbols: each rule is expanded once, and its ids are copied from there."""
    whole = np.concatenate([np.arange(first_rule, dtype=np.uint32), expand(np.arange(len(rules), dtype=np.uint32) + np.uint32(first_rule), rules, first_rule)])
    size = np.concatenate([np.ones(first_rule, np.int64), lengths.astype(np.int64)])
    starts, each = (np.cumsum(size) - size)[symbols], size[symbols]
    ends = np.cumsum(each)
    return whole[np.repeat(starts - ends + each, each) + np.arange(ends[-1] if len(ends) else 0)]


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.zeros(len(rules), np.uint64)
    while len(open_ := np.flatnonzero(lengths == 0)):
        parts = rules[open_].astype(np.int64) - first_rule
        each = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        lengths[open_] = np.where((each > 0).all(1), each.sum(1), 0)
    return lengths.astype("<u4")


class Block:
    """Consecutive documents of a token file."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        head = data[at : at + _HEADER.size]
        if len(head) < _HEADER.size or bytes(head[:8]) != MAGIC:
            raise CorruptTokenFile(f"no block starts at byte {at}")
        _, size, self.tokens, self.first_rule, n_rules, n_symbols, n_docs, self.unnamed = _HEADER.unpack(head)
        self.end = at + size
        if self.end > len(data):
            raise CorruptTokenFile("a block is cut short")
        at += _HEADER.size
        parts = []
        for kind, n in (("<u4", 2 * n_rules), ("<u4", n_rules), ("<u4", n_symbols), ("<i8", n_docs), ("<u8", n_docs)):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        rules, self.lengths, self.symbols, self.doc_ids, self.ends = parts
        self.rules = rules.reshape(-1, 2)

    @staticmethod
    def pack(doc_ids: list[int | None], rows: list[bytes], first_rule: int) -> bytes:
        """Bytes of a block of documents, given their ids and tokens; those without an id come first."""
        ids = np.frombuffer(b"".join(rows), "<u4")
        symbols, rules = compress(ids, first_rule)
        names = np.array([d or 0 for d in doc_ids], "<i8")
        ends = np.cumsum([len(r) // 4 for r in rows], dtype="<u8")
        body = b"".join(a.astype(k).tobytes() for a, k in (
            (rules, "<u4"), (expansion_lengths(rules, first_rule), "<u4"), (symbols, "<u4"), (names, "<i8"), (ends, "<u8")))
        head = _HEADER.pack(MAGIC, _HEADER.size + len(body), len(ids), first_rule, len(rules), len(symbols), len(rows),
                            sum(d is None for d in doc_ids))
        return head + body

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the block; only the symbols that cover them are expanded."""
        if start >= stop:
            return np.empty(0, np.uint32)
        ruled = self.symbols >= self.first_rule
        lengths = np.ones(len(self.symbols), np.int64)
        lengths[ruled] = self.lengths[self.symbols[ruled] - self.first_rule]
        ends = np.cumsum(lengths)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[low] - lengths[low])
        return expand(self.symbols[low:high], self.rules, self.first_rule)[start - before : stop - before]

    def document(self, i: int) -> np.ndarray:
        """Tokens of the block's document number ``i``."""
        return self.read(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, first token within the block, and tokens of every document."""
        ids = expand_all(self.symbols, self.rules, self.lengths, self.first_rule)
        if len(ids) != self.tokens:
            raise CorruptTokenFile(f"a block holds {len(ids)} tokens but states {self.tokens}")
        start = 0
        for i, end in enumerate(self.ends.tolist()):
            yield None if i < self.unnamed else int(self.doc_ids[i]), start, ids[start:end]
            start = end


def read_blocks(data: bytes) -> Iterator[Block]:
    """The blocks of a token file."""
    at = 0
    while at < len(data):
        block = Block(data, at)
        yield block
        at = block.end + 1


@lru_cache(maxsize=2)
def _encoder(name: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(SparkFiles.get(name))


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int, file_bytes: int = 32_000_000,
                      block_tokens: int = 1_000_000) -> None:
    """Encode ``doc_id, text`` and write the ids under ``path`` in ascending order of ``doc_id``.

    Every document ends with ``end_id``; a null text is empty.  A null
    ``doc_id`` comes first, repeated ones in the order of their texts.  A
    file takes about ``file_bytes`` of text, a block up to ``block_tokens`` ids or
    one longer document.  Other columns are ignored; no documents give no blocks.
    """
    spark = docs.sparkSession
    ship_code(spark)
    name = vocabulary_file.rstrip("/").rsplit("/", 1)[-1]
    if not any(f.rsplit("/", 1)[-1] == name for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(vocabulary_file)
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, rows, held = _encoder(name), [], [], 0
        first_rule = max(encoder.library.get_vocab_size(), end_id + 1)

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([Block.pack(ids, rows, first_rule)], pa.binary())], ["block"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = encoder.encode(text.as_py() or "") + end
                if rows and held + len(tokens) > 4 * block_tokens:
                    yield block()
                    ids, rows, held = [], [], 0
                ids.append(doc_id)
                rows.append(tokens)
                held += len(tokens)
        if rows:
            yield block()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.repartitionByRange(int(total // file_bytes) + 1, F.col("doc_id").asc_nulls_first())
    blocks = dealt.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(pack, "block binary")
    # The text writer writes the bytes as they are.
    blocks.select(F.col("block").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` for every document of the files under ``path``.

    ``start`` counts the tokens of all documents before it; the checksum covers
    its ids as little-endian unsigned 32-bit numbers.  Raises
    :class:`CorruptTokenFile` in the job for files that are cut short.
    """
    ship_code(spark)
    kinds = {"file": pa.string(), "doc_id": pa.int64(), "at": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for block in read_blocks(data.as_buffer()):
                    rows = [(file, d, before + at, len(ids), zlib.crc32(ids)) for d, at, ids in block.documents()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))
                    before += block.tokens

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    rows = stage(files.mapInArrow(read, "file string, doc_id long, at long, n_tokens long, ids_crc32 long"), "tokens")
    # One row per file: files are named in the order of their documents.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_path(spark: SparkSession) -> str:
    """A new folder for token files in the shared work folder."""
    return f"{work_dir(spark)}/corpus/token-files-{uuid4().hex}"
