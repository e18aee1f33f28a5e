"""Main text of web pages, with the help of wrappers inferred for each host.

Pages of one host come from a few templates. A page's stream of tags and texts is folded, so that a
group of tokens that repeats becomes one item, and is then aligned with the host's wrapper, a regular
expression without alternatives. Where they differ, what only one of them has becomes optional, and a
text that differs becomes a slot. A text that stays the same on every page belongs to the template.
Main text is what fills the slots of a page's article, or of its body where no article is marked, outside
menus, headers, footers, sidebars, notices, adverts, forms and comments.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.tasks import staged

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not page text.
RAW = frozenset("script style template noscript iframe object svg annotation textarea select".split())
#: Elements whose content is plain characters up to their own end tag, so that a "<" in it starts no tag.
PLAIN = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I)
         for name in "script style iframe noscript textarea title".split()}
#: Elements that stay within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr "
                   "math semantics mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext "
                   "munder munderover".split())
#: Elements that hold no main text.
ASIDE = frozenset("head title nav footer aside form button dialog menu".split())
#: Words of a class, id or role that mark such parts in elements of any name.
ASIDE_WORDS = frozenset("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
                        "comments consent cookie cookies disqus footer menu modal nav navbar navigation newsletter "
                        "notice popup promo related replies respond share sharing sidebar skip social sponsor "
                        "sponsored subscribe toolbar widget complementary contentinfo search dialog alert".split())
#: Words that say no more about such a part than how it looks.
PLAIN_WORDS = frozenset("area articles bar block box button buttons container content form icons inner item items "
                        "label links list outer panel posts section slot stories text thread title unit wrap "
                        "wrapper".split())
#: Elements, and words of a class, id or role, that mark the main text.
MAIN = frozenset(("article", "main"))

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_WORD = re.compile(r"[a-z]+")
_HEADING = re.compile(r">h[1-6]$")
#: Elements that a new block of the given kind closes when their end tag was left out.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}


@lru_cache(maxsize=10_000)
def _role(name: str, attributes: str, inside: bool = False) -> str:
    """"aside", "main" or "" for a start tag, which may stand ``inside`` the main text.

    There, a name that also says something else, like "related-work", is part of the text.
    """
    if name in ASIDE or _HIDDEN.search(attributes):
        return "aside"
    if name in MAIN:
        # Readers' comments are often articles of their own.
        words = _marked(attributes)
        return "aside" if words & {"comment", "comments", "reply"} else "main"
    if name in ("body", "html"):
        return ""
    if inside:
        names = [set(_WORD.findall(x)) for x in " ".join(_names(attributes)).split()]
        return "aside" if any(x & ASIDE_WORDS and x <= ASIDE_WORDS | PLAIN_WORDS for x in names) else ""
    words = _marked(attributes)
    return "aside" if words & ASIDE_WORDS else "main" if words & MAIN else ""


def _names(attributes: str) -> list[str]:
    """The class, id and role of an element."""
    return [(m[1] or m[2] or m[3] or "").lower() for m in _NAMES.finditer(attributes)]


def _marked(attributes: str) -> set[str]:
    return {w for names in _names(attributes) for w in _WORD.findall(names)}


def read_blocks(page: str) -> list[tuple[str, str, str]]:
    """(path, role, text) of every block of text in page order.

    The path lists the open elements. A block inside a header belongs to the page's header, unless the
    header is part of an article. Unclosed elements end where their parent does.
    """
    blocks, parts, stack, at, skip = [], [], [], 0, ""

    def close_block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            roles = [r for _, r in stack if r]
            inside = "main" in roles
            if any(n == "header" for n, _ in stack) and not inside:
                roles.append("aside")
            blocks.append((">".join(n for n, _ in stack), "aside" if "aside" in roles else "main" if inside else "",
                           text))

    while token := _TOKEN.search(page, at):
        if not skip:
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if name in PLAIN and not token[1] and not token[3].endswith("/"):
            end = PLAIN[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if skip:
            if token[1] and name == skip:
                skip = ""
            continue
        if not name:
            if token[0].startswith("<![CDATA["):
                parts.append(html.escape(token[0][9:].removesuffix("]]>")))
            continue
        inside = any(role == "main" for _, role in stack)
        if name in INLINE and not _role(name, token[3], inside):
            if name == "br":
                parts.append(" ")
            continue
        if token[1]:
            if name == "p" or any(n == name for n, _ in stack):
                close_block()
            if any(n == name for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in RAW:
            if not token[3].endswith("/"):
                skip = name
            continue
        close_block()
        if name in VOID:
            continue
        if name in _CLOSED_BY:
            while stack and stack[-1][0] in _CLOSED_BY[name]:
                stack.pop()
        elif stack and stack[-1][0] == "p":
            stack.pop()
        if name == "body":
            stack = [x for x in stack if x[0] == "html"]
        stack.append((name, _role(name, token[3], inside)))
    if not skip:
        parts.append(page[at:])
    close_block()
    return blocks


#: Path of a block or of a repeated group, the texts in it that may be fixed, and whether pages can lack it.
Item = tuple[str, frozenset[str], bool]


def fold(items: list[Item], groups: frozenset[str] = frozenset(), longest: int = 6) -> list[Item]:
    """Items with every run of a repeated group of paths turned into one item that holds all its texts.

    A run of one path keeps that path, as a single block is such a run too. A group in ``groups`` is folded
    even where it occurs once.
    """
    out = list(items)
    for size in range(1, longest + 1):
        i, folded, paths = 0, [], [x[0] for x in out]
        while i < len(out):
            group, times = paths[i:i + size], 1
            while len(group) == size and paths[i + times * size:i + (times + 1) * size] == group:
                times += 1
            name = group[0] if size == 1 else f"({' '.join(group)})+" if times > 1 or groups else ""
            if times > 1 or name in groups:
                run = out[i:i + times * size]
                folded.append((name, frozenset().union(*(x[1] for x in run)), all(x[2] for x in run)))
                i += times * size
            else:
                folded.append(out[i])
                i += 1
        out = folded
    return out


def align(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """The wrapper that also fits another page or wrapper.

    Equal paths are matched in order, as many as possible. Only texts that both have stay fixed, all else is
    a slot, and an item without a partner becomes optional.
    """
    n, m = len(wrapper), len(page)
    best = [[0] * (m + 1) for _ in range(n + 1)]

    def worth(i: int, j: int) -> int:
        # A path with a common text is worth more, so that fixed texts meet each other.
        return 2 + (not wrapper[i][1].isdisjoint(page[j][1])) if wrapper[i][0] == page[j][0] else 0

    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            same = worth(i, j) if wrapper[i][0] == page[j][0] else 0
            best[i][j] = max(best[i + 1][j], best[i][j + 1], same + best[i + 1][j + 1] if same else 0)
    i = j = 0
    out = []
    while i < n or j < m:
        if i < n and j < m and (same := worth(i, j)) and best[i][j] == same + best[i + 1][j + 1]:
            out.append((wrapper[i][0], wrapper[i][1] & page[j][1], wrapper[i][2] or page[j][2]))
            i, j = i + 1, j + 1
        elif i < n and (j == m or best[i][j] == best[i + 1][j]):
            out.append((*wrapper[i][:2], True))
            i += 1
        else:
            out.append((*page[j][:2], True))
            j += 1
    return out


def _placed(path: str, text: str) -> str:
    """A text with its path. Template texts are short; a longer one is known by a hash of the whole."""
    return f"{path} {text if len(text) <= 80 else hashlib.blake2b(text.encode(), digest_size=16).hexdigest()}"


def infer_wrappers(df: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (its items as JSON) and ``pages`` with text that it fits.

    Input: ``host`` and ``html``. Each task folds the pages it reads into one wrapper a host, so at most
    one wrapper a task and host is shuffled; those are aligned with each other in turn.
    """
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                items = fold([(path, frozenset([_placed(path, text)]), False)
                              for path, role, text in read_blocks(page.as_py() or "") if role != "aside"])
                if not items:  # a page without text says nothing about the template
                    continue
                known = wrappers.get(host)
                if known is None:
                    wrappers[host] = [items, 1]
                else:
                    # Most pages fit already, and then only their texts are compared.
                    known[0] = _refine(known[0], items)
                    known[1] += 1
        yield _as_batch(wrappers)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, wrapper, pages in zip(*(c.to_pylist() for c in batch.columns)):
                if host in wrappers:
                    wrappers[host] = [_refine(wrappers[host][0], _items(wrapper)), wrappers[host][1] + pages]
                else:
                    wrappers[host] = [_items(wrapper), pages]
        yield _as_batch(wrappers)

    kind = "host string, wrapper string, pages long"
    return df.select("host", "html").mapInArrow(infer, kind).repartition("host").mapInArrow(merge, kind)


def _refine(wrapper: list[Item], items: list[Item]) -> list[Item]:
    if [x[0] for x in wrapper] != [x[0] for x in items]:
        # A group that one side repeats may occur once on the other.
        groups = frozenset(x[0] for x in (*wrapper, *items) if x[0].endswith("+"))
        if groups:
            wrapper, items = fold(wrapper, groups), fold(items, groups)
        if [x[0] for x in wrapper] != [x[0] for x in items]:
            return align(wrapper, items)
    return [(p, t & u, o or q) for (p, t, o), (_, u, q) in zip(wrapper, items)]


def _items(wrapper: str) -> list[Item]:
    return [(path, frozenset(texts), optional) for path, texts, optional in json.loads(wrapper)]


def _as_batch(wrappers: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(wrappers), pa.string()),
         pa.array([json.dumps([(p, sorted(t), o) for p, t, o in w]) for w, _ in wrappers.values()], pa.string()),
         pa.array([n for _, n in wrappers.values()], pa.int64())], ["host", "wrapper", "pages"])


def main_text(page: str, template: frozenset[str] = frozenset()) -> str:
    """The texts that fill the template's slots in the page's main part, joined by line feeds.

    The main part is what is marked as an article, or else all that is not marked as something else. Where
    it has no slot, the host repeats one text on all pages, and that text is kept. So is a heading that all
    pages share, like "Summary", in front of a slot.
    """
    blocks = read_blocks(page)
    part = "main" if any(role == "main" for _, role, _ in blocks) else ""
    texts = [(path, text) for path, role, text in blocks if role == part]
    slots, before_slot = [], False
    for path, text in reversed(texts):
        before_slot = _placed(path, text) not in template or (before_slot and bool(_HEADING.search(path)))
        if before_slot:
            slots.append(text)
    return "\n".join(slots[::-1] or [text for _, text in texts])


#: Pages of a host from which a text that they all share is taken for its template. Fewer may be copies of
#: one article, whose text would be lost.
TEMPLATE_PAGES = 5


@lru_cache(maxsize=1000)
def _fixed_texts(template: str | None) -> frozenset[str]:
    return frozenset(json.loads(template or "[]"))


def extract_text(df: DataFrame, id_columns: list[str], url_column: str, html_column: str) -> DataFrame:
    """``id_columns`` with ``text``, the main text, for every row; a null or empty page has an empty one.

    Pages with a null url or one without a host share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = df.select(*id_columns, host.alias("_host"), F.col(html_column).alias("_html"))
    wrappers = infer_wrappers(pages.select(F.col("_host").alias("host"), F.col("_html").alias("html")))

    def fixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, texts = [], []
            for name, wrapper, count in zip(*(c.to_pylist() for c in batch.columns)):
                found = [text for _, texts, optional in json.loads(wrapper) if not optional for text in texts]
                if found and count >= TEMPLATE_PAGES:
                    hosts.append(name)
                    texts.append(json.dumps(found))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(texts, pa.string())],
                                             ["_host", "_template"])

    # Once they are written, Spark knows their size: it broadcasts few and splits the pages of a busy host for many.
    templates = staged(wrappers.mapInArrow(fixed, "_host string, _template string"), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = len(id_columns)
            texts = [main_text(page.as_py() or "", _fixed_texts(template)) for page, template in
                     zip(batch.column(width), batch.column(width + 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(texts, pa.string())],
                                             [*id_columns, "text"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*id_columns).schema)
    return (pages.join(templates, "_host", "left").select(*id_columns, "_html", "_template")
            .mapInArrow(extract, f"{types}, text string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages, ["page_id", "url"], "url", "html").withColumn(
        "n_chars", F.char_length("text").cast("long"))
