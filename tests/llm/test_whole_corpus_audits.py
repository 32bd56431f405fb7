"""Exact copies, dataset manifests and source comparisons against plain Python. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import dataset_manifest, live_texts, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int, repeat string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _documents(n=300):
    """Nulls, empty and long texts, copies that differ in case, and a source with a third of all rows."""
    rng = random.Random(7)
    words = ["red", "Blue", "grün", "über", "GOLD", "één", "x9y", "Über", "sun", "moon", "\n"]
    rows = [(0, "word " * 40_000, "en", "a", 1, None, None, "")]
    for i in range(1, n):
        text = rng.choice([None, "", "Same Text", "same text", " ".join(rng.choices(words, k=rng.randint(1, 30)))])
        source = rng.choice(["a", "a", "b", "é", None, f"s{i % 7}"])
        rows.append((i, text, rng.choice(["en", "de", None]), source, rng.choice([None, i]), "x", i, None))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(5)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_largest_id_of_each_text_stays(spark, docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in _documents():
        groups[_lower(text)].append(doc_id)
    _, report = live_texts.add_texts(live_texts.empty_index(spark), docs)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["digest"].hex()) for r in report.collect()}
    assert found == {i: (max(ids), len(ids), i == max(ids), _sha(text)) for text, ids in groups.items() for i in ids}


def test_one_of_repeated_rows_stays(spark, docs):
    rows = docs.sparkSession.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    report = live_texts.add_texts(live_texts.empty_index(spark), rows)[1].collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in report) == Counter(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False)]
    )
    assert live_texts.add_texts(live_texts.empty_index(spark), docs.limit(0))[1].collect() == []


def test_removed_texts_are_new_again(spark, monkeypatch):
    monkeypatch.setattr(live_texts, "SHARD_ROWS", 20)  # more shards with every batch
    batch = lambda ids, text: spark.createDataFrame([(i, text(i)) for i in ids], "doc_id long, text string")
    name = lambda i: f"text {i % 40}"
    index, _ = live_texts.add_texts(live_texts.empty_index(spark), batch(range(60), name))
    index = live_texts.remove_texts(index, batch(range(10), name))
    index = live_texts.remove_texts(index, batch([1], lambda i: "never seen"))
    index, report = live_texts.add_texts(index, batch(range(100, 140), name))
    sizes = {r["doc_id"]: r["group_size"] for r in report.collect()}
    assert sizes == {i: 1 if i % 40 < 10 else 3 if i % 40 < 20 else 2 for i in range(100, 140)}
    assert index.shards > 1 and index.entries.count() == 40


def test_filter_tells_live_digests_through_growth_and_deletion():
    rng = random.Random(3)
    live, known = live_texts.CuckooFilter([]), set()
    for _ in range(20_000):
        digest = hashlib.sha256(str(rng.randrange(3000)).encode()).digest()
        assert (live.find(digest) is not None) == (digest in known)
        if digest in known and rng.random() < 0.6:
            live.delete(digest)
            known.discard(digest)
        elif digest not in known:
            live.insert(digest)
            known.add(digest)
    assert live.buckets > 256 and live.delete(b"x" * 32) is None


def _tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def _beside(levels, place):
    found = []
    for level in levels[:-1]:
        start = place // 3 * 3
        found += [node for i, node in enumerate(level[start : start + 3], start) if i != place]
        place //= 3
    return found


def _manifest(rows):
    sources = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        values = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))
        sources[source].append((doc_id, _sha("".join(values))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for _, leaf in sorted(sources[s])]) for s in order]
    top = _tree([tree[-1][0] for tree in trees])
    return {
        doc_id: (leaf, tree[-1][0], top[-1][0], _beside(tree, place) + _beside(top, number))
        for number, (source, tree) in enumerate(zip(order, trees))
        for place, (doc_id, leaf) in enumerate(sorted(sources[source]))
    }


@pytest.mark.parametrize("levels", [2, 9])
def test_manifest_and_proofs_match_plain_trees(docs, levels):
    """Few levels at once make many partitions and rounds."""
    copy = docs.selectExpr("doc_id", "source", "lang", "n_chars", "IF(doc_id % 3 = 0, replace(text, ' ', ''), text) AS text")
    found = dataset_manifest.check_copy(dataset_manifest.build_manifest(docs, levels), copy, levels).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found} == _manifest(_documents())
    texts = {doc_id: text for doc_id, text, *_ in _documents()}
    assert {r["doc_id"]: r["verified"] for r in found} == {i: i % 3 > 0 or " " not in (t or "") for i, t in texts.items()}


def test_copy_with_missing_repeated_and_foreign_rows(spark, docs):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(1, "a", None, 1, "x"), (1, "a", None, 1, "y"), (1, "a", None, 1, "y"), (None, None, None, None, None), (2, "b", "", 0, "")]
    manifest = dataset_manifest.build_manifest(spark.createDataFrame(rows, schema))
    same = dataset_manifest.check_copy(manifest, spark.createDataFrame(rows[::-1], schema)).collect()
    assert len(same) == 5 and all(r["verified"] for r in same)
    other = dataset_manifest.check_copy(manifest, spark.createDataFrame([*rows[:4], (3, "b", "", 0, "")], schema))
    assert sorted((r["doc_id"], r["leaf"] is None) for r in other.collect() if not r["verified"]) == [(2, False), (3, True)]
    empty = docs.limit(0)
    assert dataset_manifest.check_copy(dataset_manifest.build_manifest(empty), empty).collect() == []


def _divergence(rows, min_docs, top):
    """All shares of all terms, in plain Python."""
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", _lower(text))
        in_docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang, seen in in_docs.items():
        kept = [term for term, n in seen.items() if n >= min_docs]
        own = {source: c for (of, source), c in counts.items() if of == lang}
        own_and_all = {**own, None: sum(own.values(), Counter())}
        share = {}
        for source, c in own_and_all.items():
            total = sum(c[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in own:
            pairs = [(-sum(abs(share[source][t] - share[o][t]) for t in kept), o.encode()) for o in own if o != source]
            above = [(share[None][t] - share[source][t], t.encode()) for t in kept if own[source][t]]
            terms = sorted(x for x in above if x[0] < 0)[:top]
            for part, items in (("pair", sorted(pairs)), ("term", terms)):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("block, min_docs", [(4096, 3), (2, 3), (4096, 10**6)])
def test_divergence_matches_plain_python(docs, monkeypatch, block, min_docs):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    found = source_divergence.source_divergence(docs, min_docs, top_terms=3).collect()
    got = {tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in found}
    assert len(got) == len(found) and got == _divergence(_documents(), min_docs, 3)
    assert source_divergence.source_divergence(docs.limit(0)).collect() == []


def test_counts_passed_on_early_add_up(monkeypatch):
    texts = [text or "" for _, text, *_ in _documents()]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "source": ["a"] * len(texts), "text": texts})
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 5)
    total = Counter()
    for part in source_divergence._counted([batch]):
        total.update(dict(zip(part.column("term").to_pylist(), part.column("n").to_pylist())))
    assert total == Counter(term.decode() for text in texts for term in source_divergence.terms_of(text))


def test_trees_share_equal_subtrees_and_price_all_terms():
    rng = np.random.default_rng(5)
    for width in (1, 2, 5, 64, 100):
        counts = rng.integers(0, 3, (6, width)) * (rng.random((6, width)) < 0.3)
        counts[1] = counts[0]
        trees = source_divergence.CountTrees(counts)
        assert trees.roots[0] == trees.roots[1]
        own = [source_divergence.shares(trees.counts, int(row.sum()), width) for row in counts]
        full = [source_divergence.shares(row, int(row.sum()), width) for row in counts]
        for a in range(6):
            assert sorted(trees.present(a)) == list(np.flatnonzero(counts[a]))
            for b in range(6):
                assert trees.distance(a, b, own[a], own[b]) == np.abs(full[a] - full[b]).sum()
