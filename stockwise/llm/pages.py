"""Main text of web pages by wrapper induction.

Pages of one host share a template. The element trees of a sample of them are aligned by
simple tree matching, which pairs the most nodes in order without crossing levels. What
is found is the host's wrapper, which is then aligned with every page. Elements whose
text is the same on nearly all pages are template; the slots that vary are content. Of
those, menus, footers, notices, reader comments and so on are left out by their tag or by
the names that the page gives them, unless they hold the article. Length decides nothing.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.tables import read_table, stored

# Different pages that a host's wrapper is learned from, and the characters of HTML after which no more are taken.
SAMPLE_PAGES, SAMPLE_CHARS = 48, 1 << 24
# Of so many hosts with the most pages, only about DRAWN different pages each are moved to draw the sample from.
LARGE_HOSTS, DRAWN, DRAWS = 10_000, 4 * SAMPLE_PAGES, 1 << 20
# An element is template if its text is equal on this share of the different pages that have it, and on so many at least.
CONSTANT_SHARE, LEAST_PAGES = 0.8, 4
# Wrappers and compared structures that a task remembers.
KNOWN_WRAPPERS, KNOWN_SHAPES = 1000, 1 << 20
# Two lists of elements are matched in the best way up to so many pairs; longer ones by equal structure alone.
BEST_PAIRS = 1 << 20

RAW = "script|style|noscript|template|textarea|iframe|svg|select|title|object"
# A tag ends at its ">", and holds no "<" outside quotes; anything else that starts like a tag is text. No part
# of the pattern gives back what it took, so a page is read once from left to right.
REST = r"""(?:"[^"]*+"|'[^']*+'|[^<>"'])*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){REST}>.*?(?:</\1\s*+>|\Z)|<(/?)([a-z][^\s/<>]*+)({REST})>|<[!?/][^<>]*+>""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+""")
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split())
# Elements that end an open element of the second set, up to one of the third.
BLOCKS = frozenset("address article aside blockquote center details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li".split())
ENDS = {"li": ("li", "ul ol menu"), "dd": ("dd dt", "dl"), "dt": ("dd dt", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CHROME_TAGS = frozenset("head nav footer aside form menu button dialog".split())
CHROME_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted related
    respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo search""".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
# A name that starts so tells what a layout has beside the text, as in "has-sidebar".
LAYOUT = frozenset("has with without no".split())
CONTAINERS = frozenset("div section ul ol dl table header figure address details center".split())


class Element:
    """An element: ``items`` are texts and elements in order; ``shape`` and ``said`` stand for its structure and text.

    ``chrome`` elements are page furniture or hidden; ``named`` ones only have a name that says so.
    """

    __slots__ = ("tag", "chrome", "named", "comments", "in_article", "items", "shape", "said")

    def __init__(self, tag: str, attributes: str = "", in_article: bool = False) -> None:
        self.tag, self.in_article, self.items = tag, in_article or tag == "article", []
        self.chrome, self.named, self.comments, self.shape, self.said = tag in CHROME_TAGS, False, False, 0, 0
        if attributes.strip("/ ") and tag not in ("html", "body", "main"):
            given = {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(attributes))}
            self.chrome |= "hidden" in given or bool(UNSEEN.search(given.get("style", "")))
            words = _names(tag, given, in_article)
            self.comments = not COMMENT_NAMES.isdisjoint(words)
            self.named = self.comments or (tag != "article" and not CHROME_NAMES.isdisjoint(words))

    def elements(self) -> list[Element]:
        return [x for x in self.items if not isinstance(x, str)]


def _names(tag: str, given: dict[str, str], in_article: bool) -> set[str]:
    """The words of an element's class, role and id.

    Ids of headings and within articles name the subject, and headers there hold the title.
    """
    titles = in_article or tag in HEADINGS
    words: set[str] = set()
    for kind in ("class", "role") if titles else ("class", "role", "id"):
        for name in given.get(kind, "").lower().split():
            parts = re.split(r"[^a-z]+", name)
            words.update(parts if parts[0] not in LAYOUT else ())
    return words - {"header"} if titles else words


def parse(page: str) -> Element:
    """The element tree of a page, with missing end tags supplied; it accepts any string, in time that grows with its length."""
    root = Element("html")
    stack, at = [root], 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].items.append(page[at : token.start()])
        at = token.end()
        if not (tag := token[3]):
            continue
        tag = tag.lower()
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in ("html", "body"):
            continue
        ended, within = ENDS.get(tag, (frozenset(), frozenset()))
        if tag in BLOCKS:
            ended = ended | {"p"}
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ended:
                del stack[depth:]
                break
            if stack[depth].tag in within or (stack[depth].tag in BLOCKS and not within):
                break
        element = Element(tag, token[4], stack[-1].in_article)
        stack[-1].items.append(element)
        if tag not in VOID and len(stack) < 200:
            stack.append(element)
    if at < len(page):
        stack[-1].items.append(page[at:])
    return root


class Matcher:
    """Aligns trees; structures that were compared once are not compared again."""

    def __init__(self) -> None:
        self.shapes: dict[tuple, int] = {}
        self.sizes: list[int] = []
        self.known: dict[tuple[int, int], int] = {}

    def describe(self, element: Element) -> None:
        """Number the structure and the text of an element and all below it."""
        below = element.elements()
        for x in below:
            self.describe(x)
        key = (element.tag, *(x.shape for x in below))
        element.shape = self.shapes.setdefault(key, len(self.shapes))
        if element.shape == len(self.sizes):
            self.sizes.append(1 + sum(self.sizes[x.shape] for x in below))
        # Wrappers are used in other processes, where the built-in hash of a string differs.
        element.said = hash(tuple(xxhash.xxh3_64_intdigest(x.strip().encode()) if isinstance(x, str) else x.said for x in element.items))

    def size(self, a: Element, b: Element) -> int:
        """Number of pairs in the best matching of two trees."""
        if a.tag != b.tag:
            return 0
        if a.shape == b.shape:
            return self.sizes[a.shape]
        key = (a.shape, b.shape)
        if key not in self.known:
            self.known[key] = 1 + sum(self.size(x, y) for x, y in self.pairs(a.elements(), b.elements()))
        return self.known[key]

    def pairs(self, a: list[Element], b: list[Element]) -> list[tuple[Element, Element]]:
        """The best matching of two lists of children, in order."""
        head, tail = 0, 0
        while head < min(len(a), len(b)) and a[head].shape == b[head].shape:
            head += 1
        while tail < min(len(a), len(b)) - head and a[-1 - tail].shape == b[-1 - tail].shape:
            tail += 1
        ends = [*zip(a[:head], b[:head], strict=True), *zip(a[len(a) - tail :], b[len(b) - tail :], strict=True)]
        a, b = a[head : len(a) - tail], b[head : len(b) - tail]
        if not a or not b:
            return ends
        if len(a) * len(b) > BEST_PAIRS:
            return ends + self.equal_pairs(a, b)
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            row, above = best[i + 1], best[i]
            for j, y in enumerate(b):
                row[j + 1] = max(above[j + 1], row[j], above[j] + self.size(x, y))
        i, j = len(a), len(b)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                ends.append((a[i], b[j]))
        return ends

    @staticmethod
    def equal_pairs(a: list[Element], b: list[Element]) -> list[tuple[Element, Element]]:
        """Pairs of equal structure in order, each with the next one free."""
        places: dict[int, list[int]] = {}
        for j in range(len(b) - 1, -1, -1):
            places.setdefault(b[j].shape, []).append(j)
        pairs, free = [], 0
        for x in a:
            found = places.get(x.shape, [])
            while found and found[-1] < free:
                found.pop()
            # A partner far ahead would leave the ones before it without any.
            if found and found[-1] - free <= 1000:
                free = found.pop() + 1
                pairs.append((x, b[free - 1]))
        return pairs

    def align(self, model: Element, page: Element) -> Iterator[tuple[Element, Element]]:
        """All matched pairs of two trees, from the top."""
        open_pairs = [(model, page)]
        while open_pairs:
            x, y = open_pairs.pop()
            yield x, y
            open_pairs += self.pairs(x.elements(), y.elements())


class Wrapper:
    """The template of a host: a model page and its constant texts."""

    def __init__(self, matcher: Matcher, model: Element, constant: dict[int, int]) -> None:
        self.matcher, self.model, self.constant = matcher, model, constant

    def template(self, page: Element) -> set[int]:
        """The ids of a described page's elements that are template."""
        return {id(y) for x, y in self.matcher.align(self.model, page) if self.constant.get(id(x)) == y.said}

    def dump(self) -> str:
        def of(x: Element) -> list:
            return [x.tag, self.constant.get(id(x)), *map(of, x.elements())]

        return json.dumps(of(self.model), separators=(",", ":"))

    @classmethod
    def load(cls, matcher: Matcher, text: str) -> Wrapper:
        constant = {}

        def of(node: list) -> Element:
            x = Element(node[0])
            if node[1] is not None:
                constant[id(x)] = node[1]
            x.items = [of(below) for below in node[2:]]
            return x

        model = of(json.loads(text))
        matcher.describe(model)
        return cls(matcher, model, constant)


def _places(tree: Element) -> set[tuple]:
    """The place of every element: the tags above it, each with its number among equal ones."""
    found, todo = set(), [(tree, ())]
    while todo:
        element, place = todo.pop()
        found.add(place)
        seen: Counter = Counter()
        for x in element.elements():
            todo.append((x, (*place, x.tag, seen[x.tag])))
            seen[x.tag] += 1
    return found


def learn_wrapper(trees: list[Element]) -> Wrapper | None:
    """The wrapper of pages of one host, if enough of them differ.

    Pages with the same main text count once, so copies of a page make no template. The
    model is the page with most of the elements that half of the pages have. Only
    containers are judged: a paragraph that many articles share is still part of them.
    """
    trees = list({main_text(tree, set()): tree for tree in trees}.values())
    if len(trees) < LEAST_PAGES:
        return None
    matcher = Matcher()
    for tree in trees:
        matcher.describe(tree)
    places = [_places(tree) for tree in trees]
    pages_with = Counter(place for found in places for place in found)
    usual = {place for place, n in pages_with.items() if 2 * n >= len(trees)}
    model = trees[max(range(len(trees)), key=lambda i: (len(places[i] & usual), -len(places[i])))]
    aligned = [[(id(x), y) for x, y in matcher.align(model, tree) if x.tag in CONTAINERS] for tree in trees]
    texts: dict[int, Counter] = {}
    for pairs in aligned:
        for x, y in pairs:
            texts.setdefault(x, Counter())[y.said] += 1
    constant = {x: text for x, found in texts.items() for text, n in found.most_common(1) if n >= max(LEAST_PAGES, CONSTANT_SHARE * found.total())}
    return Wrapper(matcher, model, constant)


def _named_furniture(tree: Element) -> tuple[set[int], set[int]]:
    """The ids of elements that are named as page furniture, and of those among them that hold a main heading."""
    furniture, titled = set(), set()

    def holds_title(element: Element) -> bool:
        held = any([holds_title(x) for x in element.elements() if not x.chrome]) or element.tag == "h1"
        if element.named:
            furniture.add(id(element))
            if held and not element.comments:
                titled.add(id(element))
        return held and not element.comments

    holds_title(tree)
    return furniture, titled


def _roots(tree: Element, template: set[int], furniture: set[int]) -> list[Element]:
    """The outermost articles of a page outside template, else its main elements, else the whole page.

    Those within the fewest elements of ``furniture`` count, so a layout's name hides no article.
    """
    for tag in ("article", "main"):
        found: dict[int, list[Element]] = {}
        todo = [(tree, 0)]
        while todo:
            element, depth = todo.pop()
            depth += id(element) in furniture
            if element.tag == tag:
                found.setdefault(depth, []).append(element)
            elif not element.chrome and id(element) not in template:
                todo += [(x, depth) for x in reversed(element.elements())]
        if found:
            return found[min(found)]
    return [tree]


def _read(roots: list[Element], left_out: set[int]) -> str:
    """The text blocks of some elements, one a line."""
    blocks: list[list[str]] = [[]]

    def read(element: Element, whole_page: bool) -> None:
        for item in element.items:
            if isinstance(item, str):
                blocks[-1].append(item)
            elif item.chrome or id(item) in left_out or (whole_page and item.tag == "header"):
                continue
            elif item.tag in INLINE:
                if item.tag in ("br", "td", "th"):
                    blocks[-1].append(" ")
                read(item, whole_page)
            else:
                blocks.append([])
                read(item, whole_page)
                blocks.append([])

    for root in roots:
        blocks.append([])
        read(root, root.tag == "html")
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks if block)
    return "\n".join(line for line in lines if line)


def main_text(tree: Element, template: set[int]) -> str:
    """The text of a page outside template and page furniture.

    Names count only if they leave some text. On a page without article or main element, an
    element that holds the main heading isn't judged by its name.
    """
    furniture, titled = _named_furniture(tree)
    roots = _roots(tree, template, furniture)
    if roots[0] is tree:
        furniture -= titled
    return _read(roots, template | furniture) or (_read(roots, template) if furniture else "")


def wrapped_text(tree: Element, wrapper: Wrapper | None) -> str:
    """The main text of a page of a host with this wrapper; a page that is all template keeps its text."""
    if not wrapper:
        return main_text(tree, set())
    wrapper.matcher.describe(tree)
    return main_text(tree, wrapper.template(tree)) or main_text(tree, set())


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of equal pages of a host in a task."""
    seen: set[tuple] = set()
    for batch in batches:
        new = []
        for key in zip(batch["host"].to_pylist(), batch["digest"].to_pylist(), strict=True):
            new.append(key not in seen)
            seen.add(key)
        yield batch.filter(pa.array(new, pa.bool_()))


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wrapper of each host, from its first different pages; equal pages of a host follow each other."""

    def learned() -> Iterator[pd.DataFrame]:
        if held and (wrapper := learn_wrapper([parse(page) for page in held])):
            yield pd.DataFrame({"host": [host], "wrapper": [wrapper.dump()]})

    held, host, last, chars = [], None, None, 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.host != host:
                yield from learned()
                held, host, last, chars = [], row.host, None, 0
            if row.digest != last and len(held) < SAMPLE_PAGES and chars < SAMPLE_CHARS:
                held.append(row.html)
                last, chars = row.digest, chars + len(row.html)
    yield from learned()


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` of the hosts of ``pages`` (``host, html``) that have enough different pages.

    A wrapper is learned from the ``SAMPLE_PAGES`` different pages with the least hashes, so
    it depends neither on partitions nor on how often a page is repeated.
    """
    keyed = pages.select("host", "html", F.xxhash64("html").alias("digest"))
    count = keyed.groupBy("host").agg(F.approx_count_distinct("digest").alias("different"))
    large = count.filter(F.col("different") > DRAWN).orderBy(F.desc("different"), "host").limit(LARGE_HOSTS)
    rank = F.pmod("digest", F.lit(DRAWS))
    drawn = keyed.join(F.broadcast(large), "host", "left").filter(F.coalesce(rank * F.col("different") < DRAWN * DRAWS, F.lit(True)))
    drawn = drawn.select("host", "html", "digest").mapInArrow(_different, "host string, html string, digest long")
    drawn = drawn.repartition("host").sortWithinPartitions("host", rank, "digest")
    return drawn.mapInPandas(_learn, "host string, wrapper string")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.

    Every row gives one row. A null page is empty and has an empty text. Pages without a
    host in their address count as one host. Repeated rows are extracted alike. Pages of any
    length are read whole, and an empty table gives an empty one.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, wrappers = Matcher(), {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch["html"], batch["wrapper"], strict=True):
                if len(wrappers) > KNOWN_WRAPPERS or len(matcher.known) + len(matcher.shapes) > KNOWN_SHAPES:
                    matcher, wrappers = Matcher(), {}
                if wrapper and wrapper not in wrappers:
                    wrappers[wrapper] = Wrapper.load(matcher, wrapper)
                texts.append(wrapped_text(parse(page), wrappers.get(wrapper)))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = stored(host_wrappers(rows), "wrappers")
    rows = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, source_dir, "pages"))
