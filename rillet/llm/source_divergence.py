"""How far the sources of a language differ in their words, and which words set each apart.

Every group of documents with one language and source has a segment tree over the term ids
whose leaves are the terms' counts. Equal subtrees of all groups are one node, so long runs of
absent terms cost one node per level. Two groups are compared by walking both trees at once;
a pair of nodes that comes up again is priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.ranking import top_k_per_group
from rillet.scratch import saved

#: Terms in fewer documents of a language than this are left out.
MIN_DOCS = 30
#: Setting-apart terms reported for each group.
TOP_TERMS = 50
#: Shares are counted in units of one over this.
UNIT = 1_000_000_000
#: Added to every count, so that no share is zero.
PRIOR = 5
#: Terms of a language that one task compares: its trees have about so many leaves.
BLOCK_TERMS = 1 << 12
#: Distinct terms a task counts before it passes its counts on: bounds its memory.
HELD_TERMS = 400_000

#: Letters of ASCII in lower case and all bytes beyond ASCII; everything else parts terms.
_LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, lower-cased, and non-ASCII characters."""
    return text.encode().translate(_LETTERS).split()


class CountTrees:
    """Segment trees over the columns of ``counts``, one tree per row; equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        rows, self.width = counts.shape
        full = 1 << max(self.width - 1, 0).bit_length()
        self.padding = full - self.width
        padded = np.zeros((rows, full), np.int64)
        padded[:, : self.width] = counts
        self.counts, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(rows, full)
        self.levels = []
        empty = 0 if self.counts[0] == 0 else -1  # the node of the level that has zeros only, if any
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            known, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(rows, -1)
            self.levels.append((known // size, known % size, empty))
            empty = 0 if empty == 0 and known[0] == 0 else -1
        self.roots, self.empty = nodes[:, 0], empty

    def distance(self, a: int, b: int, shares_a: np.ndarray, shares_b: np.ndarray) -> int:
        """Summed difference of two rows' shares; ``shares_*`` has a row's share for each of ``counts``."""
        x, y, steps = self.roots[a : a + 1], self.roots[b : b + 1], []
        for left, right, _ in reversed(self.levels):
            x, y = np.concatenate([left[x], right[x]]), np.concatenate([left[y], right[y]])
            size = int(y.max()) + 1
            pairs, places = np.unique(x * size + y, return_inverse=True)
            x, y = pairs // size, pairs % size
            steps.append(places)
        prices = np.abs(shares_a[x] - shares_b[y])
        for places in reversed(steps):
            prices = prices[places].reshape(2, -1).sum(axis=0)
        absent = abs(int(shares_a[0]) - int(shares_b[0])) if self.padding else 0
        return int(prices[0]) - self.padding * absent

    def present(self, row: int) -> np.ndarray:
        """Columns in which a row's count is not zero, skipping subtrees without any."""
        nodes, places = self.roots[row : row + 1], np.zeros(1, np.int64)
        nodes, places = nodes[nodes != self.empty], places[nodes != self.empty]
        for left, right, empty in reversed(self.levels):
            nodes, places = np.concatenate([left[nodes], right[nodes]]), np.concatenate([2 * places, 2 * places + 1])
            nodes, places = nodes[nodes != empty], places[nodes != empty]
        return places


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The smoothed share of each count in ``total``, exact in units."""
    return np.array([1 + UNIT * (int(n) + PRIOR) // (total + PRIOR * terms) for n in counts], np.int64)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source that occur together.

    Part ``pair`` compares the source with each other source of the language; ``value`` is the summed
    difference of their terms' shares. Part ``term`` lists the terms whose share is furthest above the
    language's. NULL language, source and text count as empty strings, repeated rows as documents of
    their own; other columns are ignored and an empty table gives no rows. The number of ``pair`` rows
    grows with the square of a language's sources, which is what the comparison asks for.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms, _ = saved(_kept_terms(docs, min_docs), "kept-terms")
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    languages, _ = saved(
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))).alias("counts"))
        .join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
        .withColumn("terms", F.coalesce("terms", F.lit(0)))
        .withColumn("blocks", F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))),
        "language-totals",
    )
    heads = languages.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "terms", F.lit(None).alias("term"), "counts"
    )
    leaves = terms.join(languages.select("lang", "blocks"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), F.lit(None).alias("terms"), "term", "counts"
    )

    def compared(rows: pa.Table) -> pa.Table:
        return _compared(top_terms, rows)

    found = (
        heads.unionByName(leaves)
        .groupBy("lang", "block")
        .applyInArrow(compared, "lang string, source string, part string, item string, value long")
    )
    found, _ = saved(found, "compared-sources")
    order = [F.desc("value"), F.asc("item")]
    pairs = (
        found.where("part = 'pair'")
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    )
    return pairs.unionByName(top_k_per_group(found.where("part = 'term'"), ["lang", "source"], order, top_terms))


def _kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term, counts)`` of the terms in enough documents; ``counts`` has a count per source."""
    counted = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    return (
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs)
        .drop("docs")
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, added up within the task."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms, own = terms_of(text), counts[lang, source]
            held -= len(own)
            own.update(terms)
            held += len(own)
            docs[lang, source].update(set(terms))
            if held > HELD_TERMS:
                yield from _count_rows(counts, docs)
                counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from _count_rows(counts, docs)


def _count_rows(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in counts.items():
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array(terms.values(), pa.int64()),
                pa.array(map(docs[lang, source].__getitem__, terms), pa.int64()),
            ],
            ["lang", "source", "term", "n", "docs"],
        )


def _compared(top_terms: int, rows: pa.Table) -> pa.Table:
    """All pairs of sources and the setting-apart terms, over one block of a language's terms."""
    rows = rows.to_pylist()
    head = next(row for row in rows if row["term"] is None)
    sources = {group["source"]: i for i, group in enumerate(head["counts"])}
    totals = [group["n"] for group in head["counts"]]
    # Frequent terms first, so that absent ones lie side by side.
    leaves = sorted((r for r in rows if r["term"] is not None), key=lambda r: (-sum(c["n"] for c in r["counts"]), r["term"]))
    counts = np.zeros((len(sources) + 1, len(leaves)), np.int64)
    for place, leaf in enumerate(leaves):
        for group in leaf["counts"]:
            counts[sources[group["source"]], place] = group["n"]
    counts[-1] = counts.sum(axis=0)  # the language as a whole
    found = []
    if leaves:
        trees = CountTrees(counts)
        own = [shares(trees.counts, total, head["terms"]) for total in [*totals, sum(totals)]]
        of_language = shares(counts[-1], sum(totals), head["terms"])
    for a, i in sources.items():
        for b, j in sources.items():
            if i < j:
                value = trees.distance(i, j, own[i], own[j]) if leaves else 0
                found += [(a, "pair", b, value), (b, "pair", a, value)]
        if leaves:
            places = trees.present(i)
            above = own[i][np.searchsorted(trees.counts, counts[i, places])] - of_language[places]
            terms = sorted((-int(f), leaves[place]["term"].encode()) for f, place in zip(above, places) if f > 0)
            found += [(a, "term", term.decode(), -f) for f, term in terms[:top_terms]]
    columns = list(zip(*found)) or [()] * 4
    return pa.table(
        [pa.array([head["lang"]] * len(found), pa.string())]
        + [pa.array(column, kind) for column, kind in zip(columns, [pa.string()] * 3 + [pa.int64()])],
        names=["lang", "source", "part", "item", "value"],
    )


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
