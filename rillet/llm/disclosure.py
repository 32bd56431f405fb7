"""Find personal data in texts, and the words of the same documents that give it away.

Patterns find the protected entities: mail addresses, IP addresses, card and phone numbers.
A name or nickname in the same document can reveal the same person, so the corpus is asked
how strongly: if most of all documents that show a word also show the same entity, the word
discloses it. Its information about the entity, in bits, decides whether the word is
generalised or removed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rillet.llm.spans import SPAN, count_of, spans_text, with_added_spans
from rillet.scratch import saved

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
#: Documents that must show word and entity together.
MIN_DOCUMENTS = 3
#: Least share of a word's documents that show the entity.
MIN_SHARE = 0.5
#: Bits that a word must tell about an entity to be generalised, and to be removed.
GENERALISE_BITS, REMOVE_BITS = 4.0, 8.0
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: What stands for a span in a sanitised text.
LABELS = ("<EMAIL>", "<IP>", "<CARD>", "<PHONE>", "<WORD>", "")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks only around each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        match = start < at and _DOMAIN.match(text, at)
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def entities_in(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of each protected entity, by kind; kind is a place in KINDS."""
    found = [(0, start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def disclosing_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (protected entities) and ``spans`` (with disclosing words) for every row.

    A word counts once per document, and is marked wherever it stands in documents that show
    the entity. NULL text counts as empty; repeated rows
    stay and count as documents; other columns are ignored; an empty table gives no rows.
    """
    return _judged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")).drop("row")


def _judged(rows: DataFrame) -> DataFrame:
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, text string, base array<{SPAN}>, entities array<long>"
    found, _ = saved(rows.select("row", "doc_id", "text").mapInArrow(_entities, schema), "entities")
    total = F.broadcast(found.agg(F.count("*").alias("total")))  # one row
    shown = found.select("row", F.explode("entities").alias("entity"))
    # Entities of the same documents are judged as one group; a share is 1 at most, so very common ones tell too little.
    entities = (
        shown.groupBy("entity")
        .agg(F.count("*").alias("of_entity"), F.bit_xor(F.xxhash64("row")).alias("group"))
        .where(F.col("of_entity") >= MIN_DOCUMENTS)
        .join(total)
        .where(F.log2(F.col("total") / F.col("of_entity")) >= GENERALISE_BITS)
    )
    groups = shown.join(entities, "entity").groupBy("row").agg(
        F.collect_set(F.struct("group", "of_entity")).alias("groups")
    )
    each = (
        found.where(F.col("text").isNotNull())
        .select("row", "text", "base")
        .join(groups, "row")
        .mapInArrow(
            _words,
            "row long, groups array<struct<group:long,of_entity:long>>, "
            "words array<struct<word:long,places:array<struct<start:long,end:long>>>>",
        )
        .select("row", "groups", F.inline("words"))
        .select("row", "word", "places", F.inline("groups"))
    )
    pairs = each.groupBy("group", "of_entity", "word").agg(F.count("*").alias("together"))
    words = rows.select("text").mapInArrow(_word_counts, "word long, documents long").groupBy("word").agg(
        F.sum("documents").alias("of_word")
    )
    share = F.col("together") / F.col("of_word")
    bits = F.log2(share * F.col("total") / F.col("of_entity"))
    disclosing = (
        pairs.where(F.col("together") >= MIN_DOCUMENTS)
        .join(words, "word")
        .where(share >= MIN_SHARE)
        .join(total)
        .where(bits >= GENERALISE_BITS)
        .select("group", "of_entity", "word", F.when(bits >= REMOVE_BITS, 5).otherwise(4).alias("kind"))
    )
    span = F.struct("kind", "start", "end").alias("span")
    added = (
        each.join(disclosing, ["group", "of_entity", "word"])
        .select("row", "kind", F.inline("places"))
        .groupBy("row", "start", "end")
        .agg(F.max("kind").alias("kind"))
    )
    return with_added_spans(found.select("row", "doc_id", "base"), added.select("row", span))


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's entities; only texts that have some are kept."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        texts, base, entities = [], [], []
        for text in batch.column("text").to_pylist():
            found = entities_in(text or "")
            texts.append(text if found else None)
            base.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            entities.append(list({_hash(f"{k}:{text[s:e].lower()}") for k, s, e in found}))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("doc_id"),
                pa.array(texts, pa.string()),
                pa.array(base, pa.list_(span)),
                pa.array(entities, pa.list_(pa.int64())),
            ],
            names=["row", "doc_id", "text", "base", "entities"],
        )


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with blanks for the spans, so that all else keeps its place."""
    out, done = [], 0
    for start, end in sorted(spans):
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join(out) + text[done:]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of each word outside entities."""
    place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    word_at = pa.struct([("word", pa.int64()), ("places", pa.list_(place))])
    for batch in batches:
        words = []
        for text, base in zip(batch.column("text").to_pylist(), batch.column("base").to_pylist()):
            places = defaultdict(list)
            for m in _WORD.finditer(_without(text, [(span["start"], span["end"]) for span in base])):
                places[m[0].lower()].append({"start": m.start(), "end": m.end()})
            words.append([{"word": _hash(word), "places": own} for word, own in places.items()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("groups"), pa.array(words, pa.list_(word_at))],
            names=["row", "groups", "words"],
        )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word stands outside entities, added up before they leave the task."""
    counts = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array(map(_hash, counts), pa.int64())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "documents"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            text = text or ""
            found = [(start, end) for _, start, end in entities_in(text)]
            counts.update({word.lower() for word in set(_WORD.findall(_without(text, found)))})
            if len(counts) >= COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def _hash(value: str) -> int:
    return xxh3_64_intdigest(value.encode()) - (1 << 63)


def sanitised(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with entities and disclosing words replaced by LABELS; NULL text stays NULL."""
    rows, _ = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "texts")
    joined = rows.join(_judged(rows).select("row", "spans"), "row").select("doc_id", "text", "spans")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())
            texts = pa.array([_replaced(text, spans) for text, spans in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "text"])

    return joined.mapInArrow(replace, docs.select("doc_id", "text").schema)


def _replaced(text: str | None, spans: list[dict]) -> str | None:
    """The text with labels for spans; of overlapping spans the first counts, or the longer."""
    if text is None:
        return None
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done : span["start"]], LABELS[span["kind"]]]
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with its words that disclose it."""
    found = disclosing_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *(count_of(F.col("base"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])),
        F.sha2(spans_text(F.col("base"), KINDS), 256).alias("base_sha256"),
        spans_text(F.col("spans"), KINDS).alias("spans"),
    )
