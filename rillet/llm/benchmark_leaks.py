"""Find test items that leaked into documents, also with a word or two changed.

Pigeonhole matching: an item of which up to ``k`` characters may differ is cut into more
than ``k`` pieces, in pairs, so at least one pair has one change at most and one of its
pieces occurs unchanged. That holds wherever the cuts are, so they are chosen to make the
pieces as rare in the documents as a sample can tell. One automaton finds the pieces of all
items in a single pass over a text; where the other piece of the pair stands beside a hit,
Myers' bit-parallel algorithm measures the edit distance of the whole item.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rillet.llm.batches import with_column

#: Share of an item's characters that may be inserted, deleted or replaced; covers two other words in most items.
MAX_ERROR_RATE = 0.14
#: Items are searched in blocks of this many characters: one pass over the documents each.
BLOCK_CHARS = 2_000_000

#: The rarity of pieces is judged by so many characters, of so many documents at most. This changes the speed only.
SAMPLE_CHARS, SAMPLE_DOCS = 300_000, 200
#: Characters of the sequences that are counted for it, and of a piece at least and at most.
GRAM, SHORTEST, LONGEST = 5, 4, 20

_HITS = "item_id {item}, distance int, match_start long, match_end long"


def normalised(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str, max_distance: int) -> tuple[int, int] | None:
    """Edit distance and end of the substring of ``text`` nearest to ``item``, if within the limit."""
    last = 1 << (len(item) - 1)
    full = (last << 1) - 1
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    plus, minus, score, best = full, 0, len(item), None
    for end, char in enumerate(text, 1):
        match = where.get(char, 0)
        across = ((((match & plus) + plus) ^ plus) | match | minus) & full
        up = minus | (full & ~(across | plus))
        down = plus & across
        if up & last:
            score += 1
        elif down & last:
            score -= 1
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(across | up))
        minus = up & across
        if score <= max_distance and (best is None or score < best[0]):
            best = score, end
    return best


def gram_counts(texts: Iterable[str | None], most: int = SAMPLE_CHARS) -> Counter:
    """How often each sequence of ``GRAM`` characters, and of one less, occurs in the first ``most`` characters."""
    counts: Counter = Counter()
    for text in texts:
        text = normalised(text)[:most]
        for size in (GRAM - 1, GRAM):
            counts.update(text[i : i + size] for i in range(len(text) - size + 1))
        most -= len(text)
        if most <= 0:
            break
    return counts


def piece_cuts(text: str, max_error_rate: float, grams: Counter | None = None) -> list[int]:
    """Where to cut a normalised text into pieces: so that they occur least often by ``grams``, or evenly."""
    length = len(text)
    errors = int(length * max_error_rate)
    count = (errors + 2) // 2 * 2 if 0 < errors <= length - 2 else errors + 1
    if not grams or length < SHORTEST * count or length > LONGEST * count:
        return [length * i // count for i in range(count + 1)]
    # The chance of each character after those before it gives the expected count of any piece.
    first = np.log([grams[text[i : i + GRAM - 1]] + 0.1 for i in range(length)])
    ratios = [(grams[text[i : i + GRAM]] + 0.1) / (grams[text[i : i + GRAM - 1]] + 1) for i in range(length)]
    chain = np.concatenate([[0], np.cumsum(np.log(ratios))])
    costs = {}
    for size in range(SHORTEST, min(LONGEST, length) + 1):
        starts = np.arange(length - size + 1)
        costs[size] = np.exp(first[starts] + chain[starts + size - GRAM + 1] - chain[starts])
    least, sizes = np.full(length + 1, np.inf), []
    least[0] = 0
    for _ in range(count):
        best, chosen = np.full(length + 1, np.inf), np.zeros(length + 1, int)
        for size, cost in costs.items():
            total = least[: length + 1 - size] + cost
            better = total < best[size:]
            best[size:][better], chosen[size:][better] = total[better], size
        least = best
        sizes.append(chosen)
    cuts = [length]
    for chosen in reversed(sizes):
        cuts.append(cuts[-1] - int(chosen[cuts[-1]]))
    return cuts[::-1]


class ItemSearch:
    """Finds the given items in texts. An item is ``(id, text)`` or, cut beforehand, ``(id, text, cuts)``."""

    def __init__(self, items: list[tuple], max_error_rate: float = MAX_ERROR_RATE):
        self.items = []
        pieces: dict[str, list[tuple[int, int, str, str]]] = defaultdict(list)
        for item_id, text, *own_cuts in items:
            text = normalised(text)
            if not text:
                continue
            errors = int(len(text) * max_error_rate)
            paired = 0 < errors <= len(text) - 2
            cuts = own_cuts[0] if own_cuts else piece_cuts(text, max_error_rate)
            for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                after = text[end : cuts[i + 2]] if paired and i % 2 == 0 else ""
                before = text[cuts[i - 1] : start][::-1] if paired and i % 2 else ""
                pieces[text[start:end]].append((len(self.items), start, after, before))
            self.items.append((item_id, text, errors))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def matches(self, text: str | None) -> Iterator[tuple[object, int, int, int]]:
        """``(item id, distance, start, end)`` of each item's best match in the normalised text."""
        if not self.items:
            return
        text = normalised(text)
        backwards = text[::-1]
        begins = defaultdict(set)
        for last, (length, owners) in self.automaton.iter(text):
            end = last + 1
            for item, offset, after, before in owners:
                if _stands_at(after, text, end) if after else _stands_at(before, backwards, len(text) - end + length):
                    begins[item].add(end - length - offset)
        for item, starts in begins.items():
            item_id, wanted, errors = self.items[item]
            best = None
            for start, end in _windows(sorted(starts), len(wanted), errors):
                found = best_match(wanted, text[max(start, 0) : end], errors)
                if found and (best is None or found[0] < best[0]):
                    best = found[0], max(start, 0) + found[1]
            if best:
                yield item_id, best[0], max(best[1] - len(wanted), 0), best[1]


def _stands_at(piece: str, text: str, at: int) -> bool:
    """Whether the text goes on with the piece, of which one character may be inserted, deleted or replaced."""
    if text.startswith(piece, at):
        return True
    same = 0
    while text[at : at + 1] == piece[same]:
        same += 1
        at += 1
    rest = piece[same + 1 :]
    return text.startswith(rest, at) or text.startswith(rest, at + 1) or text.startswith(piece[same:], at + 1)


def _windows(starts: list[int], length: int, errors: int) -> Iterator[tuple[int, int]]:
    """Spans to search around aligned piece hits; overlapping ones are one span."""
    begin, end = starts[0] - errors, starts[0] + length + errors
    for start in starts[1:]:
        if start - errors > end:
            yield begin, end
            begin = start - errors
        end = start + length + errors
    yield begin, end


def item_blocks(
    docs: DataFrame, items: DataFrame, max_error_rate: float, block_chars: int = BLOCK_CHARS
) -> Iterator[list[tuple[object, str, list[int]]]]:
    """The items ``(item_id, text, cuts)`` in lists of bounded size, whatever their number."""
    sample = docs.select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).take(SAMPLE_DOCS)
    grams = gram_counts(row["text"] for row in sample)

    def with_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalised(text) for text in batch.column("text").to_pylist()]
            cuts = [piece_cuts(text, max_error_rate, grams) for text in texts]
            yield with_column(with_column(batch, "text", texts, pa.string()), "cuts", cuts, pa.list_(pa.int32()))

    known = items.select("item_id", "text").where(F.col("text").isNotNull())
    block, size = [], 0
    item_type = known.schema["item_id"].dataType.simpleString()
    for row in known.mapInArrow(with_cuts, f"item_id {item_type}, text string, cuts array<int>").toLocalIterator():
        block.append(tuple(row))
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(docs: DataFrame, items: DataFrame, max_error_rate: float = MAX_ERROR_RATE) -> DataFrame:
    """One row per document and item found in it, with the best match's edit distance and place.

    Case and white space do not count. ``match_start`` (up to the edit distance off) and
    ``match_end`` are code points of the normalised text. Empty and NULL texts match
    nothing; an item given twice is found twice; other columns are ignored. Empty tables
    give no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + _HITS.format(item=items.schema["item_id"].dataType.simpleString())
    texts = docs.select("doc_id", "text")
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    found = [
        texts.mapInArrow(partial(_hits, block, item_type, max_error_rate), schema)
        for block in item_blocks(docs, items, max_error_rate)
    ]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def _hits(
    items: list, item_type: pa.DataType, max_error_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    search = ItemSearch(items, max_error_rate)
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for match in search.matches(text):
                rows.append(row)
                found.append(match)
        item_ids, distances, starts, ends = zip(*found) if found else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(rows, pa.int64())),
                pa.array(item_ids, item_type),
                pa.array(distances, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(ends, pa.int64()),
            ],
            names=["doc_id", "item_id", "distance", "match_start", "match_end"],
        )


def without_leaks(docs: DataFrame, items: DataFrame, max_error_rate: float = MAX_ERROR_RATE) -> DataFrame:
    """The rows of ``docs`` in whose ``text`` no item is found; columns stay as they are."""

    def clean(block: list, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(block, max_error_rate)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([next(search.matches(text), None) is None for text in texts], pa.bool_()))

    for block in item_blocks(docs, items, max_error_rate):
        docs = docs.mapInArrow(partial(clean, block), docs.schema)
    return docs


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, and which."""
    return leaked_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
