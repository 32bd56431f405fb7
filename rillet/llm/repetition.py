"""Quality rules on texts that repeat themselves, from suffix arrays over their words.

The suffix array of a text puts equal beginnings next to each other, so the longest
common prefix of neighbours is the longest passage that starts at a word and occurs
again. The union of these passages tells how much of a text is repetition, and the
longest of them whether it was copied as a block. Texts are sorted many at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillet.llm.batches import with_column

#: Characters that natural text has few of.
SYMBOLS = "#*$%&|<>"
#: Fewer words than this are no text.
MIN_WORDS = 50
#: Largest share (percent) of words in three-word windows that occur twice or more.
MAX_WINDOW_PERCENT = 50
#: A passage of so many words that occurs again counts as repetition.
MIN_PASSAGE_WORDS = 10
#: Largest share (percent) of words in such passages.
MAX_PASSAGE_PERCENT = 30
#: Longest passage (words) that may occur again.
MAX_PASSAGE_WORDS = 200
#: Words sorted at once, or one longer text.
BLOCK_WORDS = 1 << 19

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_repeat"]


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each position: length of the longest passage from there that its text holds elsewhere too.

    ``words`` are word numbers of texts in a row, ``texts`` the text's number for each
    word, ascending. Lengths under 3 are given as 0. Passages may overlap themselves.
    """
    n = len(words)
    if n < 4:
        return np.zeros(n, np.int64)
    rank = _dense_starts(texts.astype(np.int64) << 32 | words)
    levels = [np.append(rank, -1)]
    span, active = 1, _tied(rank)
    while len(active):
        after = levels[-1][np.minimum(active + span, n)].astype(np.int64)
        after[(active + span >= n) | (texts[np.minimum(active + span, n - 1)] != texts[active])] = -1
        first = rank[active].astype(np.int64)
        within = _dense_starts(first << 32 | (after + 1))
        group = _dense_starts(first)
        rank = rank.copy()
        rank[active] += within - group
        levels.append(np.append(rank, -1))
        active, span = active[_tied_of(within)], span * 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    left, right = order[:-1], order[1:]
    two_words = levels[min(1, len(levels) - 1)]
    close = two_words[left] == two_words[right]
    left, right = left[close], right[close]
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(left + common, n)] == levels[level][np.minimum(right + common, n)]
        common[same] += 1 << level
    common[common < 3] = 0
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _dense_starts(keys: np.ndarray) -> np.ndarray:
    """For each key: how many keys are smaller."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return ranks


def _tied_of(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks, minlength=len(ranks))[ranks] > 1


def _tied(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_tied_of(ranks))


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` positions that lies in any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def repetition_counts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated windows of 3, words in repeated passages, longest repeat."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts], np.int64)
    total = int(sizes.sum())
    words = np.fromiter((numbers[w] for text in texts for w in text), np.int64, total)
    owner = np.repeat(np.arange(len(texts)), sizes)
    longest = longest_repeats(words, owner)
    shares = []
    for least in (3, MIN_PASSAGE_WORDS):
        at = np.flatnonzero(longest >= least)
        inside = covered(at, longest[at], total) if total else np.zeros(0, bool)
        shares.append(np.bincount(owner[inside], minlength=len(texts)))
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, owner, longest)
    return *shares, most


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repetition_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, seven counts, and whether the text fails a rule or is kept, for every row.

    Words are runs of characters other than ASCII white space; NULL text has none.
    ``base_failed``: too few words, or too many in repeated three-word windows. ``kept``:
    not failed, and repeated passages are neither too large a share of the text nor too
    long. Repeated rows stay; other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(_reports, schema)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list] = {name: [] for name in _COUNTS}
        block, held = [], 0
        for text in batch.column("text").to_pylist():
            text = text or ""
            words = text.encode().split()
            counts["n_words"].append(len(words))
            counts["word_chars"].append(len(text) - sum(map(text.count, " \t\n\r\v\f")))
            counts["n_symbols"].append(sum(map(text.count, SYMBOLS)))
            counts["n_dup_lines"].append(repeated_lines(text))
            block.append(words)
            held += len(words)
            if held >= BLOCK_WORDS:
                _add_repeats(counts, block)
                block, held = [], 0
        _add_repeats(counts, block)
        n = {name: np.array(values, np.int64) for name, values in counts.items()}
        failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_WINDOW_PERCENT * n["n_words"])
        kept = (
            ~failed
            & (100 * n["n_passage_words"] <= MAX_PASSAGE_PERCENT * n["n_words"])
            & (n["longest_repeat"] <= MAX_PASSAGE_WORDS)
        )
        batch = batch.select(["doc_id"])
        for name in _COUNTS:
            batch = with_column(batch, name, n[name], pa.int64())
        yield with_column(with_column(batch, "base_failed", failed, pa.bool_()), "kept", kept, pa.bool_())


def _add_repeats(counts: dict[str, list], block: list[list[bytes]]) -> None:
    if block:
        for name, values in zip(_COUNTS[4:], repetition_counts(block)):
            counts[name] += values.tolist()


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repetition report of all documents."""
    return repetition_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
