"""Extract the main text of web pages with wrappers learned from each host's pages.

Pages of one host mostly come from one template. A page is read as a stream
of text blocks, each known by the elements it stands in; menus, notices and
the like, told by their elements' names, are left out. A text that most pages
of a host repeat in the same elements takes part in the stream by itself: it
may belong to the template. Runs of alike blocks are folded into repeated
groups.

Aligning the streams of a host one after another yields its wrapper, a regular
expression without alternatives: slots for varying text, fixed texts, repeated
groups, and optional parts for whatever some pages lack. A text that other
pages replace by another one turns out to fill a slot. Each page is then
matched to the wrapper, and what fills its slots is the main text.

All pages take part: their folded streams are counted by host first, so that
only distinct ones are aligned, and a host's size doesn't matter. Pages with
and without an article or main element come from different templates and have
wrappers of their own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base col embed hr img input link meta param source track wbr br".split())
# An opening tag closes an open element of these kinds, as browsers do.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
_ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
_BOUNDS = set("article aside body div footer form header main nav section table td th ul ol".split())
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Elements, and names in an element's class, id or role, that tell what isn't main text.
_ASIDE_TAGS = set("head title nav header footer aside form button menu dialog fieldset".split())
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disclaimer footer form header menu nav navbar navigation newsletter notice notices popup promo related replies search share sharing"
    " sidebar social sponsored subscribe widget".split()
)
_MAIN_WORDS = {"article", "main", "content"}
_FRAMES = {"html", "body", "main"}
# Names that begin with these tell of something else on the page, or what the page is about.
_DESCRIBES = set("has with without no not is hide show category tag type format theme".split())
_HEADED = {"article", "content", "entry", "post", "story"}  # the header of one of these holds its headline
_MAIN = re.compile(r"^(?:article|main)\b|\.(?:article|main)\b")
_HEADING = re.compile(r"(?:^|/)h[1-6][^/]*$")
_LEAST_PAGES = 3  # two pages with the same text may as well be copies
_SITE = ["host", "framed"]
MERGED_AT_ONCE = 64  # streams or wrappers that one task aligns for a host, about


def _telling_names(element: str, attributes: str) -> list[str]:
    """The words of those class names, ids and roles that tell what an element is for.

    One word is enough: `comment-list` and `main-nav` are no main text. But
    `has-sidebar` tells of something else on the page, and an `article-header`
    belongs to its article. The elements that hold a page are what they are,
    whatever their classes say, and an article is a comment or an advert only
    if a name says nothing else.
    """
    if element in _FRAMES:
        return []
    telling: set[str] = set()
    for name in " ".join(x.strip("\"'") for x in _MARKED.findall(attributes)).lower().split():
        words = re.findall(r"[^\W\d_]+", name)
        aside = _ASIDE_WORDS.intersection(words)
        if not words or words[0] in _DESCRIBES or (aside == {"header"} and _HEADED.intersection(words)):
            continue
        if aside and (element != "article" or aside.issuperset(words)):
            telling |= aside
        elif _MAIN_WORDS.issuperset(words):
            telling.update(words)
    return sorted(telling)


def page_blocks(page: str) -> list[tuple[str, str]]:
    """The page's blocks of text, each with the path of elements it stands in."""
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append(("/".join(key for _, key in stack), words))

    def close(names: set[str], bounds: set[str]) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in names:
                del stack[k:]
                return
            if stack[k][0] in bounds:
                return

    at = 0
    for m in _TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        flush()
        if m[2]:
            close({name}, {"article", "body"} - {name} if name not in ("html", "body") else set())
            continue
        if name in _ENDS_PARAGRAPH:
            close({"p"}, _BOUNDS)
        if name in _CLOSES:
            close(_CLOSES[name], _BOUNDS - {"td", "th"} if name == "tr" else _BOUNDS - _CLOSES[name])
        if name not in _VOID and not m[4].endswith("/"):
            stack.append((name, ".".join([name, *_telling_names(name, m[4])])))
    text.append(page[at:])
    flush()
    return blocks


def fold(paths: list[str]) -> list[str]:
    """A page's stream of slots, with runs of one or several alike slots folded into repeated groups."""
    out: list[str] = []
    for path in paths:
        out.append(path)
        for size in range(1, 5):
            last, before = out[-size:], out[-2 * size : -size]
            if len(before) == size and [x.rstrip("+") for x in last] == [x.rstrip("+") for x in before]:
                out[-2 * size :] = [x.rstrip("+") + "+" for x in last]
                break
    return out


def _plain(slot: str) -> str:
    return slot.rstrip("+?")


def _path(slot: str) -> str:
    return _plain(slot).split("=")[0]


def _compare(wrapper: list[str], stream: list[str]) -> Iterator[tuple[str, list[str], list[str]]]:
    """Matching parts of both: `equal`, `varying` (the same elements in the same place hold other text) or `optional`."""
    for kind, a, b, c, d in SequenceMatcher(None, [_plain(x) for x in wrapper], [_plain(x) for x in stream], autojunk=False).get_opcodes():
        ours, theirs = wrapper[a:b], stream[c:d]
        if kind == "equal":
            yield kind, ours, theirs
            continue
        same = next((k for k, (x, y) in enumerate(zip(ours, theirs)) if _path(x) != _path(y)), min(len(ours), len(theirs)))
        yield "varying", ours[:same], theirs[:same]
        yield "optional", ours[same:], theirs[same:]


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened to fit one more stream: `+` marks repeated slots, `?` those that some pages lack."""
    out: list[str] = []
    for kind, ours, theirs in _compare(wrapper, stream):
        if kind == "optional":
            out += [x.rstrip("?") + "?" for x in [*ours, *theirs]]
            continue
        for x, y in zip(ours, theirs):
            out.append((_plain(x) if kind == "equal" else _path(x)) + "+" * ("+" in x or "+" in y) + "?" * ("?" in x or "?" in y))
    return fold_optional(out)


def fixed_texts(wrapper: list[str], stream: list[str]) -> set[str]:
    """The texts in a page's stream that belong to the template, rather than fill a slot of the wrapper."""
    filling = {_plain(y) for kind, _, theirs in _compare(wrapper, stream) if kind == "varying" for y in theirs}
    return {_plain(x) for x in wrapper if "=" in x}.intersection(_plain(y) for y in stream) - filling


def fold_optional(slots: list[str]) -> list[str]:
    """Neighbouring slots of one kind become one repeated slot."""
    out: list[str] = []
    for slot in slots:
        if out and out[-1].rstrip("+?") == slot.rstrip("+?"):
            out[-1] = slot.rstrip("+?") + "+" + "?" * ("?" in out[-1] and "?" in slot)
        else:
            out.append(slot)
    return out


def main_blocks(blocks: list[tuple[str, str]]) -> tuple[bool, list[tuple[str, str]]]:
    """Whether the page has text in an article or main element, and the blocks that may be main text.

    Those are the blocks in such an element if there is one, else all; never
    those in menus, notices and the like.
    """
    own = [b for b in blocks if not _place(b[0])[0]]
    framed = [b for b in own if _place(b[0])[1]]
    return bool(framed), framed or own


@lru_cache(10_000)
def _place(path: str) -> tuple[bool, bool]:
    """Whether a path leads through an element that isn't main text, and through an article or main element."""
    keys = path.split("/")
    return any(_is_aside(key) for key in keys), any(_MAIN.search(key) for key in keys)


def _is_aside(key: str) -> bool:
    name, *marks = key.split(".")
    return name in _ASIDE_TAGS or bool(_ASIDE_WORDS.intersection(marks))


def _mark(path: str, text: str) -> int | None:
    """A hash of a text and its place. Headings have none: an article may share them with others, and still needs them."""
    if _HEADING.search(path):
        return None
    return int.from_bytes(blake2b(f"{path} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_blocks(page_blocks(x or "")) for x in batch.column("html").to_pylist()]
        marks = [[_mark(path, text) for path, text in own] for _, own in found]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id"),
                batch.column("url"),
                pa.array([framed for framed, _ in found], pa.bool_()),
                pa.array([[p for p, _ in own] for _, own in found], pa.list_(pa.string())),
                pa.array(marks, pa.list_(pa.int64())),
                pa.array([[t for _, t in own] for _, own in found], pa.list_(pa.string())),
            ],
            names=["page_id", "url", "framed", "paths", "marks", "texts"],
        )


def repeated_texts(read: DataFrame) -> DataFrame:
    """host, framed and repeated: the marks of texts that at least half of the pages hold in the same elements.

    Copies of a page count once, or the text of a much copied page would look
    like a template. Hosts without such texts are left out.
    """
    pages = read.select(*_SITE, "marks", F.xxhash64("marks").alias("page"))
    totals = pages.select(*_SITE, "page").distinct().groupBy(_SITE).agg(F.count("*").alias("pages"))
    held = pages.select(*_SITE, "page", F.explode(F.array_compact("marks")).alias("mark")).distinct().groupBy(*_SITE, "mark").agg(F.count("*").alias("n"))
    common = held.filter(F.col("n") >= _LEAST_PAGES).join(totals, _SITE).filter(2 * F.col("n") >= F.col("pages"))
    return common.groupBy(_SITE).agg(F.collect_list("mark").alias("repeated"))


def _slots(paths: list[str], marks: list[int], repeated: set[int]) -> list[str]:
    """A page's slots: the elements' path, with the text's mark if most pages repeat it."""
    return [f"{p}={m}" if m in repeated else p for p, m in zip(paths, marks)]


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("paths", "marks", "repeated")))
        streams = pa.array([fold(_slots(p, m, set(r))) for p, m, r in rows], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("framed"), streams], names=[*_SITE, "stream"])


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for several streams or wrappers of a host, the commonest first."""
    rows = rows.assign(order=rows["stream"].map("\n".join)).sort_values(["n", "order"], ascending=[False, True])
    wrapper: list[str] = []
    for k, stream in enumerate(rows["stream"]):
        wrapper = align(wrapper, list(stream)) if k else list(stream)
    return pd.DataFrame({**{c: [rows[c].iloc[0]] for c in [*_SITE, "part"]}, "stream": [wrapper], "n": [int(rows["n"].sum())]})


def learn_wrappers(read: DataFrame, repeated: DataFrame) -> DataFrame:
    """host, framed, repeated and wrapper of the hosts whose pages repeat texts; elsewhere all text varies."""
    known = read.select(*_SITE, "paths", "marks").join(repeated, _SITE)
    streams = known.mapInArrow(_stream, "host string, framed boolean, stream array<string>").groupBy(*_SITE, "stream").agg(F.count("*").alias("n"))
    return merge_streams(materialize(streams, "streams")).select(*_SITE, F.col("stream").alias("wrapper")).join(repeated, _SITE)


def merge_streams(streams: DataFrame) -> DataFrame:
    """One wrapper for each host and kind of page, merged in rounds of bounded groups, however many streams there are."""
    parts = streams.groupBy(_SITE).agg(F.ceil(F.count("*") / MERGED_AT_ONCE).alias("parts"))
    most = parts.agg(F.max("parts")).first()[0] or 1
    merged = streams.join(parts, _SITE).withColumn("part", F.pmod(F.xxhash64("stream"), "parts"))
    kind = "host string, framed boolean, part long, stream array<string>, n long"
    merged = merged.select(*_SITE, "part", "stream", "n").groupBy(*_SITE, "part").applyInPandas(_merge, kind)
    while most > 1:
        merged = merged.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE)).groupBy(*_SITE, "part").applyInPandas(_merge, kind)
        most = -(-most // MERGED_AT_ONCE)
    return merged


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fixed = lru_cache(10_000)(lambda wrapper, stream: fixed_texts(list(wrapper), list(stream)))
    for batch in batches:
        found = []
        for paths, marks, texts, repeated, wrapper in zip(*(batch.column(c).to_pylist() for c in ("paths", "marks", "texts", "repeated", "wrapper"))):
            if repeated and not set(repeated).isdisjoint(marks):
                slots = _slots(paths, marks, set(repeated))
                template = fixed(tuple(wrapper), tuple(fold(slots)))
                texts = [t for t, slot in zip(texts, slots) if slot not in template]
            found.append("\n".join(texts))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Each page's main text: page_id, url, text and n_chars.

    White space inside a block becomes one space, and blocks are joined by
    line breaks in page order. A null or empty page, or one without main
    text, has an empty text. Pages with a null url, or one without a host,
    count as one host's. Repeated rows are read alike, other columns are
    ignored, and an empty table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit("")))
    ids = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    schema = f"{ids}, framed boolean, paths array<string>, marks array<long>, texts array<string>"
    read = materialize(pages.select("page_id", "url", "html").mapInArrow(_read, schema).withColumn("host", host), "pages")
    wrappers = materialize(learn_wrappers(read, materialize(repeated_texts(read), "repeated")), "wrappers")
    filled = read.join(wrappers, _SITE, "left").select("page_id", "url", "paths", "marks", "texts", "repeated", "wrapper")
    return filled.mapInArrow(_fill, f"{ids}, text string").withColumn("n_chars", F.length("text").cast("long"))
