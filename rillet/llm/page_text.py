"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

Each element gets features of its own (tag, words of its class and id, text and link density,
depth, siblings) and the trees' odds that it belongs to the article. Decoding is
hierarchical: what is dropped takes everything inside along, what is kept needs all around
it kept, and the likeliest such choice for the whole page wins, so answers for an element
and its parts never contradict each other.

The trees learn from the pages themselves. Their semantic tags say which parts are
article and which are not; for training, these parts are also put into other layouts, with
plain ``div`` elements, sidebars, forms and reader comments, so that the model does not
rely on the tags alone.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.batches import with_column

#: Pages that the trees learn from at most.
TRAIN_PAGES = 200
#: Number and depth of the trees, learning rate, and feature thresholds to try.
TREES, DEPTH, RATE, CUTS = 40, 3, 0.3, 24

#: Characters of pages that are judged together: bounds a task's memory.
BATCH_CHARS = 1_000_000

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold text of the page.
_SILENT = frozenset("head script style noscript template svg iframe object select textarea button title".split())
#: Elements whose content is raw text up to their end tag.
_RAW = frozenset("script style textarea title noscript iframe".split())
#: Start tags that leave an open head open; all others, and text, end it.
_IN_HEAD = frozenset("html base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that don't interrupt a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Blocks that belong to the run of text they stand in.
_PLAIN = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre".split())
#: Elements that a start tag of the key closes, up to the nearest list, table or section.
_CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
_SCOPES = frozenset("html body table ul ol dl div section article aside main nav header footer form td th".split())

#: Words in class, id and role attributes that tell what an element is for.
_TOKENS = {
    "text": "article content main post story entry body text",
    "menu": "nav menu navigation breadcrumb breadcrumbs tabs toolbar",
    "edge": "header footer masthead banner copyright colophon top bottom",
    "side": "sidebar aside related widget recommended popular share social tags more",
    "advert": "ad ads advert advertisement sponsor sponsored promo promoted",
    "notice": "cookie cookies consent notice popup modal alert newsletter subscribe signup gdpr privacy",
    "talk": "comment comments reply replies discussion respond disqus",
    "form": "form search login field contact",
}
_TOKEN_OF = {word: i for i, words in enumerate(_TOKENS.values()) for word in words.split()}
_TAGS = "article main section div p h1 h2 h3 ul ol li table blockquote pre figure nav header footer aside form".split()

#: Only the first character after ``=`` can open a quoted value; other quotes are plain characters.
_VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|{_VALUE})*+)(?:>|\Z)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD_END = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")


@dataclass
class Node:
    """An element, with its children and pieces of text in page order."""

    tag: str
    parent: int
    depth: int
    tokens: frozenset[int] = frozenset()
    parts: list = field(default_factory=list)  # numbers of child nodes, and strings
    attributes: str = ""


def parse(page: str | None) -> list[Node]:
    """The elements of a page in document order, parents first; the first one is the page."""
    page = re.sub(r"</?\Z", "", page or "")  # a page may be cut off within a tag
    nodes, open_nodes, at = [Node("html", -1, 0)], [0], 0
    places: dict[str, list[int]] = defaultdict(list)  # where each tag stands in open_nodes, so that nothing is searched

    def last(tags: Iterable[str]) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=0)

    def close(tags: Iterable[str], scopes: Iterable[str] = ()) -> None:
        """Close the last open element with one of the tags, and all inside it, unless a scope begins after it."""
        place = last(tags)
        if place and place >= last(scopes):
            while len(open_nodes) > place:
                places[nodes[open_nodes.pop()].tag].pop()

    def end_head() -> None:
        if nodes[open_nodes[-1]].tag == "head":
            close(["head"])

    while at < len(page):
        mark = _MARKUP.search(page, at)
        text = page[at : mark.start()] if mark else page[at:]
        if text:
            if text.strip():
                end_head()
            nodes[open_nodes[-1]].parts.append(html.unescape(text))
        if not mark:
            break
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if mark[1]:
            close([tag])
            continue
        if tag not in _IN_HEAD:
            end_head()
        if tag in ("html", "body"):
            continue
        if tag in _ENDS_PARAGRAPH:
            close(["p"], _SCOPES)
        if tag in _CLOSES:
            close(_CLOSES[tag], _SCOPES - {"td", "th"} if tag in ("tr", "td", "th") else _SCOPES)
        parent = open_nodes[-1]
        nodes[parent].parts.append(len(nodes))
        nodes.append(Node(tag, parent, nodes[parent].depth + 1, _tokens(mark[3]), attributes=mark[3]))
        if tag in _RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif tag not in _VOID and not mark[3].endswith("/"):
            places[tag].append(len(open_nodes))
            open_nodes.append(len(nodes) - 1)
    return nodes


def _tokens(attributes: str) -> frozenset[int]:
    if "=" not in attributes:
        return frozenset()
    found = (value for m in _ATTRIBUTE.finditer(attributes) for value in m.groups()[1:] if value)
    words = (word.lower() for value in found for word in _WORD_END.split(value))
    return frozenset(_TOKEN_OF[word] for word in words if word in _TOKEN_OF)


def features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per element."""
    n, kinds = len(nodes), len(_TOKENS)
    own = np.zeros((n, 5))  # characters, characters in links, elements, sentence marks, paragraphs
    around = np.zeros((n, kinds + len(_TAGS)))  # tokens and tags of the element and all around it
    for i, node in enumerate(nodes):
        text = "".join(part for part in node.parts if isinstance(part, str))
        own[i] = len(text.strip()), 0, 1, text.count(".") + text.count(","), node.tag == "p"
        if i:
            around[i] = around[node.parent]
        around[i, list(node.tokens)] = 1
        if node.tag in _TAGS:
            around[i, kinds + _TAGS.index(node.tag)] = 1
    whole = own.copy()
    for i in range(n - 1, 0, -1):
        if nodes[i].tag == "a":
            whole[i, 1] = whole[i, 0]
        whole[nodes[i].parent] += whole[i]
    chars, linked, elements, marks, paragraphs = whole.T
    parents = np.array([max(node.parent, 0) for node in nodes])
    siblings = np.bincount(parents[1:], minlength=n)[parents] if n > 1 else np.zeros(n)
    numbers = [
        np.log1p(chars),
        linked / np.maximum(chars, 1),
        chars / elements,
        marks / np.maximum(chars, 1),
        np.log1p(paragraphs),
        chars / max(chars[0], 1),
        chars / np.maximum(chars[parents], 1),
        [node.depth for node in nodes],
        siblings,
        linked[parents] / np.maximum(chars[parents], 1),
    ]
    own_tags = np.array([[node.tag == tag for tag in _TAGS] for node in nodes], float)
    return np.column_stack([*numbers, around, own_tags])


class BoostedTrees:
    """Gradient-boosted regression trees on the logistic loss; all leaves lie at one depth."""

    def __init__(self) -> None:
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])) for column in x.T]
        cuts = [np.unique(np.r_[c, (column.min() + column.max()) / 2]) for c, column in zip(cuts, x.T)]
        bins = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
        share = min(max(y.mean(), 1e-3), 1 - 1e-3)
        self.start = math.log(share / (1 - share))
        odds = np.full(len(y), self.start)
        width = max(map(len, cuts)) + 1
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = y - chance, chance * (1 - chance)
            leaf, splits = np.zeros(len(y), np.int64), []
            for depth in range(DEPTH):
                best = [(0.0, 0, math.inf, width)] * (1 << depth)
                for column in range(x.shape[1]):
                    place = leaf * width + bins[:, column]
                    size = width << depth
                    g = np.bincount(place, slope, size).reshape(-1, width).cumsum(axis=1)
                    h = np.bincount(place, curve, size).reshape(-1, width).cumsum(axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    gain = gain[:, : len(cuts[column])]
                    for node, at in enumerate(gain.argmax(axis=1)):
                        if gain[node, at] > best[node][0] + 1e-9:
                            best[node] = gain[node, at], column, cuts[column][at], at
                splits.append([(column, cut) for _, column, cut, _ in best])
                columns = np.array([column for _, column, _, _ in best])
                places = np.array([at for _, _, _, at in best])
                leaf = leaf * 2 + (bins[np.arange(len(y)), columns[leaf]] > places[leaf])
            values = np.bincount(leaf, slope, 1 << DEPTH) / (np.bincount(leaf, curve, 1 << DEPTH) + 1)
            self.trees.append(([tuple(map(np.array, zip(*level))) for level in splits], RATE * values))
            odds += RATE * values[leaf]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for splits, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for columns, cuts in splits:
                leaf = leaf * 2 + (x[rows, columns[leaf]] > cuts[leaf])
            total += values[leaf]
        return total


def _with_siblings(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The odds, with plain blocks judged together with those beside them, by length.

    A short heading or list item says little by itself. Blocks that name their purpose stand alone.
    """
    together: dict[int, list[int]] = defaultdict(list)
    for i, node in enumerate(nodes):
        if node.tag in _PLAIN and not node.tokens:
            together[node.parent].append(i)
    shared = log_odds.copy()
    for blocks in together.values():
        if len(blocks) > 1:
            lengths = [1 + sum(len(part) for part in nodes[i].parts if isinstance(part, str)) for i in blocks]
            shared[blocks] = np.average(log_odds[blocks], weights=lengths)
    return shared


def decode(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of kept elements in which all around a kept element is kept too."""
    follows = [node.tag in _INLINE for node in nodes]  # parts of a line stay or go with it
    keep_gain = np.where(follows, 1e-9, _with_siblings(nodes, log_odds))
    keep_gain[[node.tag in _SILENT for node in nodes]] = -np.inf
    gain = keep_gain.copy()
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    kept = gain > 0
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] &= kept[nodes[i].parent]
    return kept


def blocks_of(nodes: list[Node], kept: np.ndarray) -> str:
    """The text of the kept elements: one line per block, with single spaces inside."""
    lines, line = [], []

    def end_line() -> None:
        text = " ".join("".join(line).split())
        if text:
            lines.append(text)
        line.clear()

    stack = [(0, 0)]
    while stack:
        i, at = stack.pop()
        node = nodes[i]
        inline = node.tag in _INLINE
        if at == 0 and not inline:
            end_line()
        while at < len(node.parts):
            part = node.parts[at]
            at += 1
            if isinstance(part, str):
                line.append(part)
            elif kept[part]:
                stack += [(i, at), (part, 0)]
                break
            elif nodes[part].tag not in _INLINE:
                end_line()
        else:
            if node.tag == "br":
                line.append(" ")
            if not inline:
                end_line()
    end_line()
    return "\n".join(lines)


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    parsed = [parse(page) for page in pages]
    if not parsed:
        return []
    odds = model.log_odds(np.concatenate([features(nodes) for nodes in parsed]))
    ends = np.cumsum([len(nodes) for nodes in parsed])
    return [
        blocks_of(nodes, decode(nodes, own)) for nodes, own in zip(parsed, np.split(odds, ends[:-1]), strict=True)
    ]


def layouts(pages: list[list[Node]], rng: np.random.Generator) -> Iterator[str]:
    """Pages in other layouts, made of the texts of given ones; ``data-main`` marks the article, ``data-rest`` the rest."""
    texts = [[html.escape(text) for text in _texts(nodes, "p") if text] for nodes in pages]
    texts = [own for own in texts if own]
    links = [html.escape(text) for nodes in pages for text in _texts(nodes, "a")]
    links = links or ["more", "next"]
    pick = lambda options: options[int(rng.integers(len(options)))]
    some = lambda low, high: range(int(rng.integers(low, high)))
    note = lambda: pick(pick(texts))[:200]
    name = lambda kind: pick(_TOKENS[kind].split())

    def junk(kind: str, tag: str, inside: str) -> str:
        shown = pick(["div", tag])
        named = f' {pick(["class", "id"])}="{name(kind)}"' if shown == "div" or rng.random() < 0.7 else ""
        return f"<{shown}{named} data-rest>{inside}</{shown}>"

    def menu() -> str:
        return junk("menu", "nav", "<ul>" + "".join(f'<li><a href="/x">{pick(links)}</a></li>' for _ in some(2, 9)) + "</ul>")

    def talk() -> str:
        said = "".join(f'<div class="comment"><b>{pick(links)}</b><p>{pick(pick(texts))}</p></div>' for _ in some(1, 5))
        return junk("talk", "section", f"<h3>{pick(links)}</h3>{said}")

    def side() -> str:
        return junk("side", "aside", f"<h3>{pick(links)}</h3><p>{note()}</p>" + menu() * int(rng.integers(2)))

    def form() -> str:
        return junk("form", "form", f"<p>{note()}</p><label>{pick(links)}</label><input><button>{pick(links)}</button>")

    simple = [
        lambda: junk("advert", "aside", note()),
        lambda: junk("advert", "div", f"<p>{note()}</p>"),
        lambda: junk("notice", "div", f"<p>{note()}</p><button>{pick(links)}</button>"),
    ]
    for own in texts:
        if rng.random() < 0.25:  # hardly any text
            own = [text[: int(rng.integers(5, 40))] for text in own[: int(rng.integers(1, 3))]]
        body = [f"<p>{text}</p>" for text in own]
        if rng.random() < 0.5:
            body.insert(int(rng.integers(len(body) + 1)), pick([f"<h2>{note()[:40]}</h2>", f"<blockquote>{note()}</blockquote>"]))
        if rng.random() < 0.4:
            length = pick([12, 200])
            body.insert(int(rng.integers(len(body) + 1)), "<ul>" + "".join(f"<li>{note()[:length]}</li>" for _ in some(1, 5)) + "</ul>")
        if rng.random() < 0.4:
            body.insert(int(rng.integers(len(body) + 1)), pick([*simple, side, form, talk])())
        tag = pick(["article", "main", "div", "section"])
        named = f' {pick(["class", "id"])}="{name("text")}"' if tag != "article" and rng.random() < 0.9 else ""
        main = f"<{tag}{named} data-main><h1>{own[0][:60]}</h1>{''.join(body)}</{tag}>"
        top = junk("edge", "header", pick([f"<h1>{pick(links)}</h1>", f"<p>{note()}</p>"]) + menu() * int(rng.integers(2)))
        before = [top, menu(), *(pick([*simple, side, form])() for _ in some(0, 3))]
        after = [*(pick([*simple, side, form, talk])() for _ in some(0, 4)), junk("edge", "footer", f"&copy; {note()}")]
        if rng.random() < 0.2:  # laid out with a table
            main = f"<td data-main>{pick(['', f'<h2>{note()[:20]}</h2>'])}{''.join(body)}</td>"
            cells = [f"<td data-rest>{menu()}</td>", main, f"<td data-rest>{side()}</td>"]
            yield f"<table><tr><td data-rest>{top}</td></tr><tr>{''.join(cells[int(rng.integers(2)):])}</tr></table>"
            continue
        page = "".join([*before, main, *after])
        yield f'<div class="{pick(["page", "wrapper", "container"])}">{page}</div>' if rng.random() < 0.5 else page


def _texts(nodes: list[Node], tag: str) -> list[str]:
    """The texts of all elements with the tag, but for those inside another one."""
    inside, found = [False] * len(nodes), []
    for i, node in enumerate(nodes):
        inside[i] = node.tag == tag or (i > 0 and inside[node.parent])
        if node.tag == tag and not (i > 0 and inside[node.parent]):
            pieces, left = [], [i]
            while left:
                part = left.pop()
                if isinstance(part, str):
                    pieces.append(part)
                else:
                    left += reversed(nodes[part].parts)
            found.append(" ".join("".join(pieces).split()))
    return found


_REST = frozenset("nav header footer aside form".split())


def main_labels(nodes: list[Node]) -> np.ndarray:
    """1 for elements of the article and those around it, by semantic tags or the marks of ``layouts``."""
    inside, label = np.zeros(len(nodes), bool), np.zeros(len(nodes))
    marked = any("data-main" in node.attributes for node in nodes)
    for i, node in enumerate(nodes):
        begins = "data-main" in node.attributes if marked else node.tag in ("article", "main")
        ends = "data-rest" in node.attributes or node.tag in _SILENT or (not marked and node.tag in _REST)
        inside[i] = (begins or (i > 0 and inside[node.parent])) and not ends
        if begins and inside[i]:
            above = node.parent
            while above >= 0:
                label[above], above = 1, nodes[above].parent
    return np.maximum(label, inside)


def fit_main_text(pages: DataFrame, most: int = TRAIN_PAGES) -> BoostedTrees:
    """Trees taught by at most ``most`` pages, chosen by a hash of ``page_id``, and by other layouts of them."""
    known = pages.where(F.col("html").isNotNull()).select(F.xxhash64("page_id").alias("place"), "html")
    first = [row["place"] for row in known.select("place").orderBy("place").limit(most).collect()]
    chosen = known.where(F.col("place") <= F.lit(max(first, default=0)))  # so tasks send few pages
    rows = chosen.orderBy("place", "html").limit(most).collect()
    parsed = [parse(row["html"]) for row in rows]
    rng = np.random.default_rng(7)
    lessons = [nodes for nodes in parsed if any(node.tag in ("article", "main") for node in nodes)]
    lessons += [parse(page) for _ in range(3) for page in layouts(parsed, rng)]
    if not lessons:
        return BoostedTrees()
    x, y = np.concatenate(list(map(features, lessons))), np.concatenate(list(map(main_labels, lessons)))
    judged = np.concatenate([[n.tag not in _SILENT and n.tag not in _INLINE for n in nodes] for nodes in lessons])
    return BoostedTrees().fit(x[judged], y[judged])


def with_main_text(pages: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text_col`` (replaced if it exists).

    Character references are decoded, each block is one line, and nothing of the article is
    left out. The text is empty if the page is NULL, empty or has none. Repeated pages get the
    same text each; an empty table gives an empty one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c.lower() != text_col.lower()]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, pages_now, size = [], [], 0
            for page in batch.column("html"):
                pages_now.append(page.as_py())
                size += len(pages_now[-1] or "")
                if size > BATCH_CHARS:
                    texts += main_texts(pages_now, shared.value)
                    pages_now, size = [], 0
            texts += main_texts(pages_now, shared.value)
            yield with_column(batch, text_col, texts, pa.string())

    return pages.select(*kept).mapInArrow(of_batches, pages.select(*kept).schema.add(text_col, "string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    texts = with_main_text(pages, fit_main_text(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
