"""Whole results of the document jobs against plain Python, over texts with many near misses.

All texts, addresses, card numbers and credentials are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from rillet.llm import disclosure, packing, repetition, secret_owners, simhash_trie

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

PIECES = [
    "mail a.b@mail.example now", "x@y", "é@a.b.c-d.", "a@b..c", "@@a@b.c@d.e", "10.20.30.40", "999.1.1.1", "1.2.3.4.5.6.7.8", "0001.2.3.4",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111 1111 1111", "1234567890123", "+1 (555) 010-7788", "+49 30 1234567 89", "+12",
    'password = "hunter22"', "API_KEY: abc", "api-key=abcdef", "Token:'x.y/z=1'", "secret=secret=secret99", "AKIA" + "Q7ZX2M4N8B1V5C9L", "AKIASHORT",
    "deadbeef" * 4, "DEADBEEF" * 4, "0123456789abcdef01234567", "one two three one two three", "# $ % {}", "\n", "\n\n", "same line\nsame line", " ",
    "\t", "\x0b", "\x85", " ", "İstanbul", "naïve café", "日本語", "the cat sat on the mat", "THE CAT sat", "\x1f",
]


def _texts():
    rng = random.Random(21)
    texts = [None, "", " ", "one", "one two", *PIECES]
    texts += [rng.choice(["", " ", "\n"]).join(rng.choices(PIECES, k=rng.randint(2, 40))) for _ in range(250)]
    plain = [" ".join(rng.choices("a b c d e f g h i j k l m n".split(), k=120)) for _ in range(20)]
    return texts + plain + [text.replace("a b", "a x", 1) for text in plain] + [" ".join(map(str, range(9000)))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, f"s{i % 5}") for i, text in enumerate(_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def _by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == len(_texts())
    return {r["doc_id"]: r for r in rows}


def _sha(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()).hexdigest()


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, folder):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(part) <= 255 for part in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and _luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    got = _by_id(disclosure.document_personal_data(spark, folder))
    for i, text in enumerate(_texts()):
        spans = [(k, *m.span()) for k, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text or "") if fits(m[0])]
        counts = Counter(kind for kind, *_ in spans)
        assert [got[i][f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds] and got[i]["base_sha256"] == _sha(spans), text
        assert {f"{k}:{s}:{e}" for k, s, e in spans} <= set(got[i]["spans"].split(","))


def test_secrets(spark, folder):
    names = r"(?i:password|passwd|secret|token|api_?key)"
    kinds = {
        "assign": (names + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    got = _by_id(secret_owners.document_secrets(spark, folder))
    for i, text in enumerate(_texts()):
        spans = [(k, *m.span()) for k, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text or "", re.ASCII) if fits(m)]
        spans.sort(key=lambda span: (span[1], list(kinds).index(span[0])))
        counts = Counter(kind for kind, *_ in spans)
        assert [got[i][f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds] and got[i]["base_sha256"] == _sha(spans), text


def test_repetition_counts(spark, folder):
    got = _by_id(repetition.document_repetition(spark, folder))
    for i, text in enumerate(_texts()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j + k for j, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
        assert [got[i][c] for c in columns] == [*want, failed], text
        assert not (failed and got[i]["kept"])


def test_fingerprints_and_groups(spark, folder):
    marks = {}
    for i, text in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        marks[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    linked = True
    while linked:
        linked = False
        for a in marks:
            for b in marks:
                if group[a] < group[b] and (marks[a] ^ marks[b]).bit_count() <= 2:
                    group[b], linked = group[a], True
    got = _by_id(simhash_trie.document_groups(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{m:016x}", group[i]) for i, m in marks.items()}


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_packed_ids_are_those_of_the_plain_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.document_packing(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(_texts()):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for row in sorted(pieces[i], key=lambda r: r["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids), text
            assert row["ids_crc32"] == zlib.crc32(ids[at : at + row["length"]].tobytes()), text
            at += row["length"]
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
