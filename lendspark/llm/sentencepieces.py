"""Encode texts with a merge-type SentencePiece vocabulary, and decode them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from lendspark.session import ship_code

_SPACE = "▁"
_WORDS = re.compile(" +[^ ]*")


class MergeEncoder:
    """Merges adjacent symbols, best score first, until no pair is in the vocabulary.

    No piece of such a vocabulary has a space after another character, so a
    text falls into words with their leading spaces, which are encoded one by
    one and remembered (``remember`` words at most, then afresh).  Every newly
    encoded word is checked against the sentencepiece library; ``ValueError`` is
    raised should its ids differ, as for a vocabulary that normalises texts.
    """

    def __init__(self, model_file: str, remember: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(lib.get_piece_size()) if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in plain}
        self.whole_texts = any(_SPACE in p.lstrip(_SPACE) for p in self.ids)
        self.byte_ids = {int(lib.id_to_piece(i)[3:5], 16): i for i in range(lib.get_piece_size()) if lib.is_byte(i)}
        self.end = np.int32(lib.eos_id()).tobytes()
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.spelled: list[bytes | None] = [None] * lib.get_piece_size()
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(_SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.spelled[i] = bytes([value])
        for i in range(lib.get_piece_size()):
            if lib.is_control(i):
                self.spelled[i] = b""

    def merge(self, word: str) -> list[int]:
        """Ids of a word whose spaces are written as the vocabulary writes them."""
        scores = self.scores
        symbols: list[str | None] = list(word)
        after = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        agenda = []
        for i in range(len(word) - 1):
            pair = word[i : i + 2]
            if pair in scores:
                agenda.append((-scores[pair], i, pair))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= len(word) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, None
            after[left] = after[right]
            if after[left] < len(word):
                before[after[left]] = left
                joined = pair + symbols[after[left]]
                if joined in scores:
                    heappush(agenda, (-scores[joined], left, joined))
            if before[left] >= 0:
                joined = symbols[before[left]] + pair
                if joined in scores:
                    heappush(agenda, (-scores[joined], before[left], joined))
        out = []
        for symbol in symbols:
            if symbol is None:
                continue
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in symbol.encode()]
            else:
                out.append(self.library.unk_id())
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text with the end id, as 32-bit numbers; a null text is empty."""
        split = []
        for text in texts:
            text = (text or "").replace(_SPACE, " ")
            if not text:
                split.append([])
            elif self.whole_texts:
                split.append([text])
            elif text[0] == " " or "  " in text:
                split.append([w[1:] for w in _WORDS.findall(" " + text)])
            else:
                split.append(text.split(" "))
        known = self.known
        if len(known) > self.remember:
            known.clear()
        new = [w for w in {w for words in split for w in words} if w not in known]
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            for word, checked in zip(part, self.library.encode(part, num_threads=1), strict=True):
                ids = self.merge(_SPACE + word.replace(" ", _SPACE)) if word else checked or [self.ids[_SPACE]]
                if word and ids != checked:
                    raise ValueError(f"merging {word[:80]!r} gives other ids than the sentencepiece library")
                known[word] = np.array(ids, np.int32).tobytes()
        return [b"".join([*map(known.__getitem__, words), self.end]) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, as the library gives it."""
        try:
            return b"".join(map(self.spelled.__getitem__, ids)).decode().removeprefix(" ")
        except (TypeError, UnicodeDecodeError):
            return self.library.decode(ids)


@lru_cache(maxsize=2)
def _encoder(name: str) -> MergeEncoder:
    return MergeEncoder(SparkFiles.get(name))


def _ship_model(df: DataFrame, model_file: str) -> str:
    sc = df.sparkSession.sparkContext
    name = model_file.rstrip("/").rsplit("/", 1)[-1]
    if not any(f.rsplit("/", 1)[-1] == name for f in sc.listFiles):
        sc.addFile(model_file)
    ship_code(df.sparkSession)
    return name


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id, token_ids``: the ids of every whole text, then the end id.

    A null text is encoded like an empty one, to the end id alone.  Other
    columns are ignored.
    """
    name = _ship_model(docs, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = encoder.encode(batch.column("text").to_pylist())
                ends = np.cumsum([0] + [len(r) // 4 for r in rows], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "token_ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_tokens(tokens: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id, token_ids, decoded``: the text that the ids stand for; null ids give an empty text."""
    name = _ship_model(tokens, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = batch.column("token_ids")
                ids = rows.flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
                texts = [encoder.decode(ids[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, decoded string")
