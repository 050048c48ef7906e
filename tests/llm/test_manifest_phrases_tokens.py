"""Manifests, phrases and token files against brute force and round trips, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendspark.llm import collocations, manifest, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, phrase string, steps int"
ODD = [None, "", " ", "\n\n", "a", "x" * 50_000, "ünï  cödé\t😀 ퟿", "same text here", "same text here"]


def _documents(spark, texts, langs=("en", None, "é", "fr")):
    """Documents with further columns named like the operators' own; ids 3 and 4 are null and repeated."""
    ids = [None if i == 3 else 5 if i == 4 else i for i in range(len(texts))]
    rows = [(d, None if i % 5 else "web", langs[i % len(langs)], None if i % 7 == 0 else len(t or ""), t, "x", "y", 1)
            for i, (d, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA), rows


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root of ``nodes``, and the siblings on each node's way to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            if i ^ 1 < len(nodes):
                proof.append(nodes[i ^ 1])
        at = [i // 2 for i in at]
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("n", [1, 2, 9, 2_600])
def test_manifest_equals_a_plain_merkle_tree(spark, n):
    texts = (ODD + [f"text {i}" for i in range(n)])[:n]
    docs, rows = _documents(spark, texts, ("en",) * 9 + (None, "é", "fr"))
    altered = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    out = manifest.build_manifest(docs, {"n_chars": altered}).withColumn("folded", manifest.folded_root(F.col("received_leaf"), F.col("steps")))
    got = Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], "".join(s[1:] for s in r["steps"]), r["folded"] == r["root"]) for r in out.collect())
    leaves = defaultdict(list)
    for row in rows:
        leaf = _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        leaves[row[2]].append((row[0] is not None, row[0] or 0, leaf, row[3]))
    langs = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for _, _, leaf, _ in sorted(leaves[lang], key=lambda r: r[:3])]) for lang in langs]
    root, upper = _tree([subroot for subroot, _ in trees])
    expected = Counter()
    for lang, (subroot, proofs), last in zip(langs, trees, upper):
        for (known, doc_id, leaf, n_chars), proof in zip(sorted(leaves[lang], key=lambda r: r[:3]), proofs):
            intact = not known or doc_id % 3 != 0 or n_chars is None
            expected[doc_id if known else None, leaf, subroot, root, "".join(proof + last), intact] += 1
    assert got == expected


def test_manifest_of_no_documents_is_empty(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def _phrases(rows, least, longest, top):
    counts, n = defaultdict(Counter), Counter()
    for row in rows:
        lang, text = row[2] or "und", (row[4] or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, all_ in counts.items():
        often = {p: a for p, a in all_.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    within[p[i : i + k]] = max(within[p[i : i + k]], a)
        found = []
        for p, a in often.items():
            if within[p] < a:
                score, k = min((1000 * a * n[lang] // (all_[p[:k]] * all_[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), all_[p[:k]], all_[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(found)[:top]):
            yield lang, i + 1, p.decode(), -a, left, right, n[lang], -score


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "la", "la", "é😀", "of", "the", "x", "united", "States"]
    texts = ODD + ["la la la la la"] + ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(60)) for _ in range(300)]
    docs, rows = _documents(spark, texts)
    for small in (1_000, 12_000_000):  # many shards, and one for each language
        counted = collocations.count_phrases(docs, 20, 5, shard_characters=small).collect()
        assert len(counted) == len({(r["lang"], r["phrase"]) for r in counted})
        assert all(r["f"] >= 20 or not r["words"] for r in counted)
    got = sorted(map(tuple, collocations.find_collocations(docs, least=20, top=40).collect()))
    assert got == sorted(_phrases(rows, 20, 5, 40)) and len(got) > 100
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_equal_the_library_and_a_grammar_expands_to_them():
    encoder, library, rng = token_files.ByteLevelEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY), random.Random(4)
    parts = [" ", " ", "  ", "\n", "\t", "a", "Bc", "'s", "don't", "é", "23", "²", "Ⅷ", "_", "!?", "<|endoftext|>", "😀", "\x1c", "\x85", "　", "文字", "\r\n", "٣", "\0"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    for ids in ([], [7], [7] * 1000, [1, 2, 3] * 500 + list(range(99)), [rng.randrange(5) for _ in range(20_000)]):
        ids = np.array(ids, np.uint32)
        symbols, rules = token_files.compress(ids, 100)
        assert (token_files.expand(symbols, rules, 100) == ids).all() and len(symbols) <= len(ids)


def test_frequent_words_stay_remembered_while_rare_ones_are_forgotten():
    encoder, asked = token_files.ByteLevelEncoder(VOCABULARY, remember=2_000), Counter()
    tokenize = encoder.tokenize
    encoder.tokenize = lambda word: asked.update([word]) or tokenize(word)
    for i in range(3_000):
        encoder.encode(f"a frequent {'x' * (i % 7)}y{'z' * (i // 7)}"[:60])
    assert max(asked[w] for w in asked if w.endswith("frequent")) == 1


def test_single_documents_are_read_from_a_block():
    rows = [np.array([1, 2, 3, i % 4, 2], "<u4").tobytes() * (i % 9) for i in range(300)]
    block = token_files.Block(token_files.Block.pack([None, *range(1, 300)], rows, 100))
    assert len(block.rules) and [d for d, _, _ in block.documents()] == [None, *range(1, 300)]
    for i, row in enumerate(rows):
        assert block.document(i).tobytes() == row
    with pytest.raises(token_files.CorruptTokenFile):
        token_files.Block(token_files.Block.pack([1], rows[:1], 100)[:-1])


def test_token_files_give_back_all_documents_in_order(spark, tmp_path):
    library = Tokenizer.from_file(VOCABULARY)
    docs, rows = _documents(spark, ODD + [f"text {i} of the same kind " * (i % 30) for i in range(200)])
    token_files.write_token_files(docs, f"{tmp_path}/ids", VOCABULARY, 2, file_bytes=20_000, block_tokens=3_000)
    expected, start = [], 0
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[4] is not None, (r[4] or "").encode())):
        ids = np.array(library.encode(row[4] or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((row[0], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/ids").collect()), key=lambda r: r[1]) == expected
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none", VOCABULARY, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
