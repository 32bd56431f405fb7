"""Jobs on text corpora: odd rows, and results against plain Python. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from rillet.llm import (
    benchmark_leaks,
    chat_trees,
    disclosure,
    language_id,
    line_dedup,
    packing,
    page_text,
    repetition,
    secret_owners,
    simhash_trie,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, fingerprint string, label int"

LONG = " ".join(f"word{i}" for i in range(30_000))
#: Nulls, empty and very long texts, repeated texts, a repeated row, and columns named like the jobs' own.
ODD = [
    (1, None, None, None, None, "x", "y", None),
    (2, "", "en", "a", 0, None, None, 1),
    (3, LONG, "en", "a", 5, None, None, 1),
    (4, LONG + " end", "en", None, 5, None, None, 1),
    (5, "Hello there, dear reader.\nsame line here\nsame line here", "en", "b", None, None, None, 2),
    (5, "Hello there, dear reader.\nsame line here\nsame line here", "en", "b", None, None, None, 2),
    (6, "  SAME line here \r\nother", "de", "b", 1, None, None, 3),
    (None, "same line here", "de", "b", 1, None, None, 3),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_row_jobs_give_one_row_per_document(odd, none):
    model = language_id.train([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5)
    jobs = [
        simhash_trie.near_duplicate_groups,
        line_dedup.drop_repeated_lines,
        repetition.repetition_report,
        disclosure.disclosing_spans,
        disclosure.sanitised,
        lambda docs: secret_owners.secret_spans(docs, "doc_id", "source"),
        lambda docs: language_id.with_language(docs, model, "label", "line"),
    ]
    for job in jobs:
        assert job(odd).count() == len(ODD)
        assert job(none).collect() == []


def test_lines_stay_only_in_the_first_document(odd):
    kept = {(r["doc_id"], r["text"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(odd).collect()}
    assert (5, "Hello there, dear reader.\nsame line here\nsame line here", 0) in kept
    assert (6, "other", 1) in kept
    assert (None, "same line here", 0) in kept
    assert (1, "", 0) in kept


def test_common_lines_join_like_others(odd, monkeypatch):
    usual = sorted(map(str, line_dedup.drop_repeated_lines(odd).collect()))
    for share in (0, 1):  # all lines are very common, or none is
        monkeypatch.setattr(line_dedup, "HOT_SHARE", share)
        assert sorted(map(str, line_dedup.drop_repeated_lines(odd).collect())) == usual


def test_few_filter_bits_change_no_result(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(f"line number {rng.randrange(300)}" for _ in range(5))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    full = sorted(line_dedup.drop_repeated_lines(docs).collect())
    assert sorted(line_dedup.drop_repeated_lines(docs, filter_bits=1 << 10).collect()) == full
    first = {}
    for i, text in rows:
        for line in text.split("\n"):
            first.setdefault(line, i)
    assert [r["text"] for r in full] == ["\n".join(x for x in t.split("\n") if first[x] == i) for i, t in rows]


def test_trie_walk_finds_all_close_pairs():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = base[rng.integers(0, 60, 300)] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    marks = np.unique(np.concatenate([base, near]))
    found = {(int(i), int(j)) for a, b in simhash_trie.walk_pairs(marks, marks, 2, same=True) for i, j in zip(a, b)}
    want = {(i, j) for i in range(len(marks)) for j in range(i + 1, len(marks)) if (int(marks[i]) ^ int(marks[j])).bit_count() <= 2}
    assert {tuple(sorted(pair)) for pair in found} == want
    left, right = marks[::2], marks[1::2]
    found = {(int(i), int(j)) for a, b in simhash_trie.walk_pairs(left, right, 2, same=False) for i, j in zip(a, b)}
    assert found == {(i, j) for i, x in enumerate(left) for j, y in enumerate(right) if (int(x) ^ int(y)).bit_count() <= 2}


def test_split_subtrees_give_the_same_groups(spark, monkeypatch):
    rng = random.Random(5)
    marks = list({rng.getrandbits(64) for _ in range(40)})
    marks += [m ^ 1 << rng.randrange(64) for m in marks for _ in range(3)]
    rows = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(dict.fromkeys(marks))]
    distinct = spark.createDataFrame(rows, "first_id long, fingerprint long")

    def groups():
        labels, _ = simhash_trie.component_labels(simhash_trie.linked_fingerprints(distinct, 2), "first_id", "other_id")
        return sorted(map(tuple, labels.collect()))

    whole = groups()
    monkeypatch.setattr(simhash_trie, "SUBTREE_SIZE", 30)
    assert groups() == whole and len(whole) >= 100


def test_first_of_near_duplicates_stays(odd):
    kept = [r["doc_id"] for r in simhash_trie.keep_first_of_groups(odd).collect()]
    assert sorted(kept, key=str) == [1, 3, 5, 6, None]


def _edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_of_best_match():
    rng = random.Random(6)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(*size))) for size in ((1, 90), (0, 120)))
        found = benchmark_leaks.best_match(item, text, len(item) - 1)
        want = _edit_distance(item, text)
        assert (found[0] if found else len(item)) == want


def test_search_misses_no_match_within_the_budget():
    rng = random.Random(12)
    hits = 0
    for _ in range(3000):
        item = "".join(rng.choices("abcd", k=rng.randint(1, 40)))
        changed = list(item)
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(changed) + 1)
            changed[at : at + rng.randint(0, 1)] = rng.choices("abcd", k=rng.randint(0, 1))
        text = "".join(["xy", *changed, "zx"][rng.randint(0, 1) : rng.choice([None, -1])])
        rate = rng.choice([0, 0.1, 0.2, 0.5])
        want = benchmark_leaks.best_match(item, text, int(len(item) * rate))
        found = list(benchmark_leaks.ItemSearch([(1, item)], rate).matches(text))
        assert [m[1] for m in found] == ([want[0]] if want else [])
        hits += bool(want)
    assert 500 < hits < 2900


def test_rare_pieces_miss_no_match_either():
    """The texts are random letters."""
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(60)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    grams = benchmark_leaks.gram_counts([say(2000), None])
    hits = 0
    for _ in range(300):
        item = say(rng.randint(3, 30))
        cuts = benchmark_leaks.piece_cuts(item, 0.14, grams)
        assert cuts[0] == 0 and cuts[-1] == len(item) and cuts == sorted(set(cuts))
        assert len(cuts) == len(benchmark_leaks.piece_cuts(item, 0.14))
        changed = list(item)
        for _ in range(rng.randint(0, len(item) // 6)):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randint(0, 1)] = rng.choices("abcd", k=rng.randint(0, 1))
        text = benchmark_leaks.normalised(f"{say(5)} {''.join(changed)} {say(5)}")
        want = benchmark_leaks.best_match(item, text, int(len(item) * 0.14))
        found = list(benchmark_leaks.ItemSearch([(1, item, cuts)]).matches(text))
        assert [m[1] for m in found] == ([want[0]] if want else [])
        hits += bool(want)
    assert 50 < hits < 300


def test_changed_items_are_found_and_clean_documents_stay(spark, odd, none):
    item = "Which of these seven rivers runs north through three countries before it meets the sea, and where does it begin?"
    changed = item.replace("seven", "sevn").replace("north", "North  ").replace("meets", "reaches")[:-1]
    docs = spark.createDataFrame([(1, f"So: {changed} Well."), (2, "Rivers run to the sea."), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert benchmark_leaks.leaked_items(docs, items, max_error_rate=0.05).collect() == []
    found = benchmark_leaks.leaked_items(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)] and 0 < found[0]["distance"] <= 11
    assert sorted(r["doc_id"] for r in benchmark_leaks.without_leaks(docs, items).collect()) == [2, 3]
    assert benchmark_leaks.without_leaks(odd, items).count() == len(ODD)
    assert benchmark_leaks.leaked_items(none, items).collect() == []
    assert benchmark_leaks.leaked_items(docs, items.limit(0)).collect() == []


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_packed_pieces_are_whole_and_gapless(odd, none):
    rows = packing.packed_documents(odd.where("doc_id != 5").coalesce(1), TOKENIZER).collect()
    tokens = Counter()
    for row in rows:
        tokens[row["doc_id"]] += row["length"]
    assert tokens == {row["doc_id"]: row["doc_tokens"] for row in rows} and tokens[1] == tokens[2] == 1
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert sum(n & (n - 1) != 0 for n in ends.values()) <= 1 and max(ends.values()) == 2048
    assert packing.packed_documents(none, TOKENIZER).collect() == []


def test_longest_repeats_match_brute_force():
    rng = random.Random(8)
    texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))] for _ in range(60)]
    words = np.array([w[0] for text in texts for w in text])
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    want = []
    for text in texts:
        for i in range(len(text)):
            best = 0
            for j in range(len(text)):
                n = 0
                while i != j and max(i, j) + n < len(text) and text[i + n] == text[j + n]:
                    n += 1
                best = max(best, n)
            want.append(best if best >= 3 else 0)
    assert repetition.longest_repeats(words, owner).tolist() == want


def test_copied_passages_fail_the_method(spark):
    fresh = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(1, " ".join(fresh)), (2, " ".join(fresh[:250] + ["x"] + fresh[:220]))], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in repetition.repetition_report(docs).collect()} == {1: True, 2: False}


def test_conversations_read_back_exactly(spark):
    nasty = ["", "\\", "###", "a</turn>\n### user: b", "\\### : </turn\\>", ":\\:", "####</</turn>"]
    for role in nasty:
        formatted = "".join(chat_trees.formatted_turn(role, text)[0] for text in nasty)
        assert list(chat_trees.turns_of(formatted)) == [(role, text) for text in nasty]


def test_best_branch_of_each_tree(spark):
    rows = [("t", 1, None, 0, "user", "q")]
    rows += [("t", 10 + i, 1 if i == 0 else 9 + i, 1, "assistant", f"long {i}") for i in range(20)]
    rows += [("t", 50, 1, 9, "assistant", "best"), ("loop", 1, 2, 1, "user", "x"), ("loop", 2, 1, 1, "user", "y"), (None, 1, None, 1, None, None)]
    trees = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, score int, role string, text string")
    best = chat_trees.formatted_branches(trees).collect()
    assert [(r["tree_id"], r["leaf_id"], r["text"]) for r in best] == [("t", 50, "### user: q</turn>\n### assistant: best</turn>\n")]
    both = {r["leaf_id"]: r for r in chat_trees.formatted_branches(trees, per_tree=2).collect()}
    assert [text for _, text in chat_trees.turns_of(both[29]["text"])] == ["q", *(f"long {i}" for i in range(20))]
    assert chat_trees.formatted_branches(trees.limit(0)).collect() == []


def test_disclosing_words_are_marked(spark):
    texts = [f"write to Grimbald at g@mail.example now {i}" for i in range(4)]
    texts += [f"write to someone at u{i}@mail.example now" for i in range(200)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r["text"] for r in disclosure.sanitised(docs).orderBy("doc_id").collect()]
    assert clean[0] == "write to <WORD> at <EMAIL> now 0" and clean[9] == "write to someone at <EMAIL> now" and clean[-1] is None


def test_names_beside_several_entities_are_marked(spark):
    """The contact blocks are made up for this test."""
    texts = ["Grimbald, g@mail.example, +1 (555) 010-7788, 10.1.2.3"] * 4
    texts += [f"someone, u{i}@mail.example" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r["text"] for r in disclosure.sanitised(docs).orderBy("doc_id").collect()]
    assert clean[0] == "<WORD>, <EMAIL>, <PHONE>, <IP>" and clean[9] == "someone, <EMAIL>"


def test_disclosing_words_count_in_whole_documents(spark):
    """Names and addresses are made up for this test."""
    far = " and so on" * 20
    texts = [f"Bo Grimbald wrote.{far} Mail g@mail.example, says Grimbald, on paper"] * 4
    texts += [f"someone wrote.{far} Mail u{i}@mail.example" for i in range(200)] + ["on paper"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitised(docs).collect()}
    assert clean[0] == f"<WORD> <WORD> wrote.{far} Mail <EMAIL>, <WORD> <WORD>, on paper"
    assert clean[9] == f"someone wrote.{far} Mail <EMAIL>" and clean[210] == "on paper"


def test_emails_match_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@_- é", k=25))
        assert [(s, e) for k, s, e in disclosure.entities_in(text) if k == 0] == [m.span() for m in plain.finditer(text)]


def test_widely_copied_keys_are_examples(spark):
    example, live = "AKIA" + "Q7ZX2M4N8B1V5C9L", "AKIA" + "P3RT6Y1U9K4J7H2G"
    rows = [(i, f"key {example}", f"owner{i}") for i in range(4)] + [(9 + i, f"key {live}", "one") for i in range(3)]
    found = secret_owners.secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "source")
    assert {r["doc_id"]: len(r["spans"]) - len(r["base"]) for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 9: 1, 10: 1, 11: 1}


def test_keys_in_very_many_repositories_are_examples(spark):
    """The keys are made up for this test."""
    example, live = "AKIA" + "Q7ZX2M4N8B1V5C9L", "AKIA" + "P3RT6Y1U9K4J7H2G"
    rows = [(i, f"key {example if i < 50 else live}", "one") for i in range(60)]
    found = secret_owners.secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "source")
    assert {r["doc_id"] for r in found.collect() if len(r["spans"]) > len(r["base"])} == set(range(50, 60))


def test_short_passwords_can_look_live():
    """The passwords are made up for this test."""
    assert all(map(secret_owners.looks_random, ["kitty7", "aabbcc", "x9x4p2", "0123456789abcdef" * 40]))
    assert not any(map(secret_owners.looks_random, ["xxxxxx", "ababab", "x" * 30 + "yz"]))


def test_languages_of_unseen_texts():
    english, german = "the house of the river with an old green bridge", "das alte haus der grünen brücke über den fluss"
    rng = random.Random(3)
    mixed = lambda text: " ".join(rng.choices(text.split(), k=12))
    model = language_id.train([(mixed(t), lang) for _ in range(60) for t, lang in ((english, "en"), (german, "de"))])
    predictor = model.predictor()
    tests = [(mixed(t), lang) for _ in range(50) for t, lang in ((english, "en"), (german, "de"))]
    assert sum(predictor.predict(text)[0] == lang for text, lang in tests) >= 98
    assert predictor.predict("12 ... 34") == predictor.predict(None) == ("und", 0.0)


def test_main_text_of_other_layouts(spark):
    rng = random.Random(1)
    say = lambda n: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(n)) + "."
    menu = "<nav><ul>" + "<li><a href=x>Go on</a></li>" * 5 + "</ul></nav>"
    page = lambda own: f"<html><body>{menu}<article><h1>{own[0]}</h1>{''.join(f'<p>{x} &amp; more' for x in own[1:])}</article><footer>&copy; us</footer></body></html>"
    bodies = [[say(6), *(say(rng.randint(5, 60)) for _ in range(6))] for _ in range(80)]
    rows = [(i, page(own)) for i, own in enumerate(bodies)] + [(100, None), (101, ""), (102, "<")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.with_main_text(pages, page_text.fit_main_text(pages)).collect()}
    assert texts[100] == texts[101] == texts[102] == ""
    for i, own in enumerate(bodies):
        assert texts[i] == "\n".join([own[0], *(f"{x} & more" for x in own[1:])])


def test_head_without_end_tag_keeps_the_article():
    head = "<html><head><meta charset=utf-8><title>A title</title><style>p {}</style>\n"
    for rest in ("<body><p>Some text</p>", "<p>Some text</p>", "Some text", "</head><body><p>Some text</p>"):
        nodes = page_text.parse(head + rest)
        assert page_text.blocks_of(nodes, page_text.decode(nodes, np.ones(len(nodes)))) == "Some text"


def _whole_text(page):
    nodes = page_text.parse(page)
    return page_text.blocks_of(nodes, page_text.decode(nodes, np.ones(len(nodes))))


def test_stray_quotes_in_tags_lose_no_text():
    assert _whole_text("<p title=it's>He said it isn't so.</p><p>More</p>") == "He said it isn't so.\nMore"
    assert _whole_text('<p>A <a title=5">link</a> and <i data-x="a>b" y=\'c>"d\'>more</i></p>') == "A link and more"
    assert _whole_text('<p class="x>never closed</p><p>More</p>') == "never closed\nMore"


def test_large_pages_of_unclosed_tags_take_little_time():
    started = time.process_time()
    for page in ("<p><td>" + "<b>" * 200_000 + "<hr>" * 100_000, "<a><div>" * 120_000, "<p>x<b>" * 140_000, '<i a="' * 160_000):
        assert len(page) > 900_000 and page_text.parse(page)
    assert time.process_time() - started < 60


def test_short_blocks_and_deep_pages(spark):
    """The pages are made up for this test; one of those to learn from has thousands of unclosed tags."""
    rng = random.Random(11)
    say = lambda n: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(n)) + "."
    menu = "<nav><ul>" + "<li><a href=x>Go on</a></li>" * 5 + "</ul></nav>"
    rows = [(i, f"{menu}<article><h1>{say(4)}</h1>{''.join(f'<p>{say(40)}</p>' for _ in range(5))}</article><footer>us</footer>") for i in range(60)]
    rows.append((60, f"<article><p>{'<b>' * 3000}deep</article>"))
    model = page_text.fit_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    first, second = say(50), say(60)
    listed = f"{menu}<article><h1>News</h1><p>{first}</p><ul><li>Steel<li>Stone</ul><p>{second}</p></article>"
    laid_out = f"<table><tr><td>{menu}</td><td><h2>News</h2><p>{first}</p><p>{second}</p></td></tr></table>"
    assert page_text.main_texts([listed, laid_out, rows[60][1]], model) == [
        f"News\n{first}\nSteel\nStone\n{second}", f"News\n{first}\n{second}", "deep"
    ]


def test_digest_of_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x")]
    stored = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digests = chat_trees.conversation_digests(chat_trees.formatted_branches(chat_trees.messages_of(stored)))
    found = {r["conv_id"]: r for r in digests.collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\nb\n").hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(b"b").hexdigest() and found[2]["loss_chars"] == 0
