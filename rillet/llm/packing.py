"""Pack tokenised documents into training sequences of several lengths, almost without padding.

Every document is cut into full windows of the longest tier; what is left goes to the
shortest tier that holds it. Each tier is packed best fit, gaps in long windows are
filled from the shorter tiers, and the last gap with a cut piece. A sequence whose length is a tier's needs no
padding, so only a task's very last tokens can. Finished sequences are dealt into step
groups of equal token count and like attention cost.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Sequence lengths, longest first; powers of two.
TIERS = (2048, 1024, 512, 256, 128, 64)
#: Id that ends every document.
END_ID = 1
#: Tokens that a task gathers before it packs them: bounds its memory.
BUFFER_TOKENS = 1 << 20
#: Tokens in a step group: each holds this many, whatever the lengths of its sequences.
STEP_TOKENS = 1 << 16
#: Words whose ids a task remembers.
CACHED_WORDS = 3 << 18

#: Byte-level vocabularies show bytes without a visible Latin-1 character as code points from 256 on.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_SHOWN_BYTES = {byte: 256 + place for place, byte in enumerate(_HIDDEN_BYTES)}

_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_group long"
)


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space: then the ids of a text are those of its words
    in a row, and each word needs encoding only once. Where they also ignore case and part
    letters from punctuation, a plain word shares its ids with ``word`` and the mark after it.
    """

    #: Characters that Python takes for white space and tokenizers may not.
    _DOUBTFUL = "\x1c\x1d\x1e\x1f\x85"
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}
        self.parts_plain_words = all(
            self._encode([word])[0] == b"".join(map(self._of_model, parts))
            for word, parts in (("The", ["the"]), ("Straße,", ["straße", ","]), ("ÑA.", ["ña", "."]))
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _of_model(self, word: str) -> bytes:
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(_SHOWN_BYTES)
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(shown)])

    def _learn(self, new: set[str]) -> None:
        known, others = self.words, []
        for word in new:
            plain = self.parts_plain_words and self._PLAIN.fullmatch(word)
            if plain:
                ids = b""
                for part in (plain[1].lower(), plain[2]):
                    if part not in known:
                        known[part] = self._of_model(part)
                    ids += known[part]
                known[word] = ids
            else:
                others.append(word)
        known.update(zip(others, self._encode(others)))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL has none."""
        out = []
        for start in range(0, len(texts), 500):
            some = [text or "" for text in texts[start : start + 500]]
            split = [[] if any(char in text for char in self._DOUBTFUL) else text.split() for text in some]
            if len(self.words) > CACHED_WORDS:
                self.words = {"": b""}
            self._learn(set().union(*split).difference(self.words))
            for text, words in zip(some, split):
                out.append(b"".join(map(self.words.__getitem__, words)) if words else self._encode([text])[0])
        return out


@cache
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer per Python worker: its words serve all tasks that the worker runs."""
    return WordTokenizer(path)


class Packer:
    """Packs pieces ``(length, key)`` into windows of the tiers' lengths."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tuple(sorted(tiers, reverse=True))

    def tier_of(self, length: int) -> int:
        return min((t for t in self.tiers if t >= length), default=self.tiers[0])

    def pack(self, pieces: list[tuple[int, tuple]]) -> Iterator[tuple[int, list[tuple]]]:
        """Yield ``(tier, [(doc, start, length), ...])``; a key is ``(doc, start)``.

        Every window but the last is exactly as long as its tier.
        """
        pools: dict[int, list] = {t: [] for t in self.tiers}
        left = 0
        for length, (doc, start) in pieces:
            while length > self.tiers[0]:
                yield self.tiers[0], [(doc, start, self.tiers[0])]
                start, length = start + self.tiers[0], length - self.tiers[0]
            pools[self.tier_of(length)].append((length, doc, start))
            left += length
        for pool in pools.values():
            pool.sort()
        for tier in self.tiers:
            own = pools[tier]
            shorter = [pools[t] for t in self.tiers if t <= tier]
            while own or (tier == self.tiers[-1] and left):
                if left < tier:
                    break
                window = self._fill(tier, shorter)
                left -= tier
                yield tier, window
            if own and tier != self.tiers[-1]:  # too little is left for this tier: cut to fit the next
                below = self.tiers[self.tiers.index(tier) + 1]
                for length, doc, start in own:
                    while length:
                        part = min(length, below)
                        insort(pools[self.tier_of(part)], (part, doc, start))
                        start, length = start + part, length - part
                own.clear()
        if left:
            yield self.tiers[0], [(doc, start, length) for pool in pools.values() for length, doc, start in pool]

    @staticmethod
    def _fill(tier: int, pools: list[list]) -> list[tuple]:
        """Take the longest pieces that fit, tier after tier; cut one to close the last gap."""
        window, gap = [], tier
        while gap:
            for pool in pools:
                at = bisect_right(pool, gap, key=lambda piece: piece[0])
                if at:
                    length, doc, start = pool.pop(at - 1)
                    break
            else:
                pool = next(pool for pool in reversed(pools) if pool)
                whole, doc, start = pool.pop(0)
                length = gap
                insort(pool, (whole - gap, doc, start + gap))
            window.append((doc, start, length))
            gap -= length
        return window


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence.

    ``start`` and ``length`` count the document's ids, which end with an extra id 1 and
    number ``doc_tokens``; ``ids_crc32`` is over the piece's ids as little-endian unsigned
    32-bit integers. The piece lies at ``offset`` of sequence ``sequence_id``; ``tier`` is
    the length that the sequence is to be padded to, and ``step_group`` the group of
    sequences to train on together. NULL text counts as empty: one id. Repeated rows are
    packed as often as they come; other columns are ignored; an empty table gives no rows.

    Tasks pack their own documents, so nothing is shuffled, and each pads one sequence at most.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    return rows.mapInArrow(partial(_pack_batches, tokenizer_file), f"doc_id {id_type}, {_SCHEMA}")


def _pack_batches(tokenizer_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer, packer, writer = tokenizer_of(tokenizer_file), Packer(), None
    carried: list[tuple[object, bytes, int, int]] = []  # the tokens of documents not yet packed whole
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        writer = writer or _Writer(batch.column("part")[0].as_py(), batch.schema.field("doc_id").type)
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.ids(batch.column("text").to_pylist())):
            ids += END_ID.to_bytes(4, "little")
            carried.append((doc_id, ids, 0, len(ids) // 4))
            held += len(ids) // 4
            if held >= BUFFER_TOKENS:
                carried = writer.write(packer, carried, last=False)
                held = sum(end - start for _, _, start, end in carried)
                yield from writer.batches()
    if writer:
        writer.write(packer, carried, last=True)
        yield from writer.batches()


class _Writer:
    """Numbers sequences and step groups within a task, and lists their pieces."""

    def __init__(self, part: int, id_type: pa.DataType):
        self.next_sequence, self.next_group, self.id_type = part << 32, part << 32, id_type
        self.rows: list[tuple] = []

    def write(self, packer: Packer, docs: list[tuple], last: bool) -> list[tuple]:
        """Pack ``(doc_id, ids, start, end)``; return what didn't fill a window, unless it's the last call."""
        pieces = [(end - start, (n, start)) for n, (_, _, start, end) in enumerate(docs)]
        windows, rest = [], []
        for tier, window in packer.pack(pieces):
            if not last and sum(length for _, _, length in window) < tier:
                rest = [(*docs[n][:2], start, start + length) for n, start, length in window]
            else:
                windows.append((tier, window))
        for group, (tier, window) in self._grouped(windows):
            offset = 0
            for n, start, length in window:
                doc_id, ids, _, _ = docs[n]
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                self.rows.append((doc_id, start, length, crc, len(ids) // 4, self.next_sequence, offset, tier, group))
                offset += length
            self.next_sequence += 1
        return rest

    def _grouped(self, windows: list[tuple]) -> Iterator[tuple[int, tuple]]:
        """Deal windows, the costliest first, to the group with the least attention cost that has room."""
        count = -(-sum(tier for tier, _ in windows) // STEP_TOKENS)
        groups = [(0, self.next_group + i, STEP_TOKENS) for i in range(count)]
        self.next_group += count
        cost = lambda window: sum(length * length for _, _, length in window[1])
        for window in sorted(windows, key=lambda w: (-w[0], -cost(w))):
            spent, group, room = heapq.heappop(groups)
            yield group, window
            if room > window[0]:
                heapq.heappush(groups, (spent + cost(window), group, room - window[0]))

    def batches(self) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(x.split()[0] for x in _SCHEMA.split(", "))]
        kinds = [self.id_type, *[pa.int64()] * 6, pa.int32(), pa.int64()]
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.rows), kinds)], names=names)
        self.rows = []


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens; the tokenizer is in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
