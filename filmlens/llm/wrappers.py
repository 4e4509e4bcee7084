"""Extract the main text of web pages with a wrapper learned for each host.

Pages of one host come from the same templates.  A page is a stream of tags
and text slots.  Repeated stretches of the stream, such as the paragraphs of
an article or the entries of a menu, become one repeated group.  Then the
host's streams are aligned one by one: what only some pages have becomes
optional.  The result is a regular expression without unions, the host's
wrapper.

The wrapper's text slots are weighed by what the host's pages say there: how
much text besides links, and how often it differs from page to page.  A notice
that all pages repeat weighs little, whatever it is called.  Slots of which the
host has few pages lean on other hosts that have the same slot.  On each page,
the article is the smallest container with most of the page's weight.  Text in
HTML's own elements for menus, asides, footers and forms never counts, and
slots that hold nothing but links are left out.

Streams are counted before they are aligned, so a host with many pages costs
as much as its number of different page structures.

Null and empty html give empty text.  Pages without a host share one wrapper.
Every row gives one row, repeated rows included.  Unclosed and stray tags are
tolerated, as browsers do.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.grams import in_groups
from filmlens.llm.tables import read, written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Browsers, too, read these to the end of the page if they aren't closed.
    r"|<(script|style|template|iframe)(?![\w:-]).*?(?:</\1\s*>|\Z)"
    # These end before the next one of their kind; an unclosed one has its own text and options only.
    r"|<(title|noscript|svg|select|button|textarea)(?![\w:-])(?:(?:[^<]|<(?!/?\2(?![\w:-])))*+</\2[^>]*>"
    r"|[^>]*>[^<]*(?:</?opt(?:ion|group)\b[^>]*>[^<]*)*)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|([^<]+|<)",
    re.S | re.I,
)
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
CONTAINERS = frozenset("html body header nav main article section aside footer form div ul ol dl table figure details dialog".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr address figcaption caption summary".split())
OUTSIDE = frozenset("nav aside footer form dialog".split())
HEAD = frozenset("head meta link base".split())
NUMBER = re.compile(r"\d{2,}")  # in a name, it tells pages apart, not templates
LONGEST_GROUP = 12
STREAMS_AT_ONCE = 16
# A slot counts as if this many more pages had it, with the text that it has on all hosts.
OTHER_PAGES = 5
LEAST_VARIETY = 0.05  # so that a site of copies still has articles
MOST_LINKS = 0.8


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, text or attribute names): kinds are ``open``, ``close`` and ``text``."""
    for found in TOKEN.finditer(page):
        text = found[6]
        if text is not None:
            yield "text", "", text
        elif found[4] and (name := found[4].lower()) not in HEAD:
            if found[3]:
                yield "close", name, ""
            else:
                marks = NUMBER.sub("0", " ".join(NAME.findall(found[5]))).replace("/", "-") if name in CONTAINERS and found[5] else ""
                yield "open", name, marks


def _path(open_tags: list[str]) -> str:
    return "/".join(open_tags)


def _step(open_tags: list[str], kind: str, name: str, marks: str) -> None:
    """Keep the list of open containers up to date."""
    if name in CONTAINERS:
        if kind == "open":
            open_tags.append(f"{name}.{'.'.join(marks.split())}" if marks else name)
        else:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i].partition(".")[0] == name:
                    del open_tags[i:]
                    break


# A part of a wrapper: a token, or the parts of a repeated group; and whether it is optional.
Part = tuple[str | tuple, bool]


def _append(parts: list[Part], part: Part) -> None:
    """Add a part; a stretch that repeats the one before it becomes a group with it."""
    parts.append(part)
    for n in range(1, min(LONGEST_GROUP, len(parts) - 1) + 1):
        before = parts[-1 - n][0]
        if isinstance(before, tuple) and len(before) == n and before == tuple(parts[-n:]):
            del parts[-n:]
            return
        if parts[-1 - n] == part and len(parts) >= 2 * n and parts[-n:] == parts[-2 * n : -n]:
            parts[-2 * n :] = [(tuple(parts[-n:]), False)]
            return


def stream(page: str | None) -> tuple[Part, ...]:
    """The page's tags and text slots, with stretches that repeat at once folded into groups.

    A slot is ``#`` (``@`` inside a link) and its container path.
    """
    out: list[Part] = []
    open_tags: list[str] = []
    link = False
    for kind, name, text in _tokens(page or ""):
        if kind == "text":
            token = ("@" if link else "#") + _path(open_tags)
            if text.isspace() or out[-1:] == [(token, False)]:
                continue
        else:
            _step(open_tags, kind, name, text)
            if name == "a":
                link = kind == "open"
            token = f"</{name}>" if kind == "close" else f"<{name}.{'.'.join(text.split())}>" if text else f"<{name}>"
        _append(out, (token, False))
    return tuple(out)


def align(wrapper: tuple[Part, ...], other: tuple[Part, ...]) -> tuple[Part, ...]:
    """The wrapper extended to match another stream: parts that only one of them has become optional."""

    def key(part: Part) -> str:
        return "+" + key(part[0][0]) if isinstance(part[0], tuple) else part[0]

    out: list[Part] = []
    matcher = SequenceMatcher(None, [*map(key, wrapper)], [*map(key, other)], autojunk=False)
    for same, i, j, k, m in matcher.get_opcodes():
        if same == "equal":
            for (one, may), (two, might) in zip(wrapper[i:j], other[k:m]):
                _append(out, (align(one, two) if isinstance(one, tuple) else one, may or might))
        else:
            for part, _ in (*wrapper[i:j], *other[k:m]):
                _append(out, (part, True))
    return tuple(out)


def expression(wrapper: tuple[Part, ...]) -> str:
    """The wrapper as a regular expression over tokens; every text slot is ``#``."""
    texts = ((f"( {expression(part)} )+" if isinstance(part, tuple) else part if part[0] == "<" else "#", may) for part, may in wrapper)
    return " ".join(f"[ {text} ]?" if may else text for text, may in texts)


def _flat(wrapper: tuple[Part, ...]) -> Iterator[str]:
    for part, _ in wrapper:
        if isinstance(part, tuple):
            yield from _flat(part)
        else:
            yield part


def text_slots(wrapper: tuple[Part, ...]) -> list[str]:
    """The container paths of the wrapper's text slots."""
    return sorted({token[1:] for token in _flat(wrapper) if token[0] != "<"})


class Piece(NamedTuple):
    """A piece of a page's text: its slot, its block's number and element, and whether it is in a link."""

    path: str
    block: int
    element: str
    link: bool
    text: str


def pieces(page: str | None) -> Iterator[Piece]:
    """The text of a page in order."""
    open_tags: list[str] = []
    path, block, element, link = "", 0, "", False
    for kind, name, text in _tokens(page or ""):
        if kind == "text":
            yield Piece(path, block, element, link, text)
        elif name == "a":
            link = kind == "open"
        elif name == "br":
            yield Piece(path, block, element, True, " ")
        if name in CONTAINERS:
            _step(open_tags, kind, name, text)
            path = _path(open_tags)
        if name in BLOCKS:
            block, element = block + 1, name if kind == "open" else ""


def _names(path: str) -> list[str]:
    return [step.partition(".")[0] for step in path.split("/")]


def find_article(weights: dict[str, float]) -> str:
    """The path of the smallest container that holds more than half of a page's weight, or of the article element around it."""
    sums: dict[str, float] = {}
    for path, weight in weights.items():
        steps = path.split("/")
        for i in range(len(steps)):
            inner = "/".join(steps[: i + 1])
            sums[inner] = sums.get(inner, 0) + weight
    half = sum(weights.values()) / 2
    found = max((p for p, total in sums.items() if total > half), key=lambda p: p.count("/"), default="")
    names = _names(found)
    return "/".join(found.split("/")[: names.index("article") + 1]) if "article" in names else found


def extract(page: str | None, slots: dict[str, tuple[float, float]]) -> str:
    """The article's text: one line per block, blocks parted by an empty line.

    ``slots`` gives the weight and the variety of each text slot of the host's
    wrapper.  In the article, slots that vary far less than its main slot are
    left out, as they repeat on other pages.  A first heading above the
    article belongs to it.
    """
    found = list(pieces(page))
    present = {p.path for p in found if not p.text.isspace()} & slots.keys()
    article = find_article({p: slots[p][0] for p in present})
    inner = {p for p in present if p == article or p.startswith(article + "/") or not article}
    variety = max(((slots[p][0], slots[p][1]) for p in inner), default=(0, 0))[1]
    below = len(_names(article)) if article else 0
    whole_page = set(_names(article)) <= {"", "html", "body"}
    kept = set()
    for path in inner:
        names = set(_names(path)[below:])
        if not names & OUTSIDE and not (whole_page and "header" in names) and (slots[path][0] > 0 or "header" in names):
            if slots[path][1] >= variety / 2:
                kept.add(path)
    first = next((p.block for p in found if p.path in kept and not p.text.isspace()), 0)
    titles = {p.block for p in found if p.element == "h1" and p.path in present and not OUTSIDE & set(_names(p.path))}
    title = min(titles, default=first) if not any(p.element == "h1" and p.path in kept for p in found) else first
    lines: dict[int, list[str]] = {}
    for p in found:
        if p.path in kept or (p.block == title < first):
            lines.setdefault(p.block, []).append(p.text)
    joined = (" ".join(html.unescape("".join(texts)).split()) for texts in lines.values())
    return "\n\n".join(line for line in joined if line)


def slot_texts(pages: DataFrame) -> DataFrame:
    """``host``, ``path``, ``pages``, ``texts`` (different ones), ``plain`` and ``linked`` (characters) of each text slot."""

    def read_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            rows = []
            for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found: dict[str, list[Piece]] = {}
                for piece in pieces(page):
                    if not piece.text.isspace():
                        found.setdefault(piece.path, []).append(piece)
                for path, own in found.items():
                    text = "".join(p.text for p in own)
                    linked = sum(len(p.text) for p in own if p.link)
                    rows.append((host, path, blake2b(text.encode(), digest_size=8).digest(), len(text) - linked, linked))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "path", "text", "plain", "linked"])

    sums = [F.sum(c).alias(c) for c in ("plain", "linked")]
    texts = pages.select("host", "html").mapInArrow(read_slots, "host string, path string, text binary, plain bigint, linked bigint")
    texts = texts.groupBy("host", "path", "text").agg(F.count(F.lit(1)).alias("pages"), *sums)
    return texts.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("texts"), *sums)


def weigh_slots(texts: DataFrame) -> DataFrame:
    """``host``, ``path``, ``weight`` and ``variety`` of each text slot."""
    totals = [F.sum(c).alias(f"all_{c}") for c in ("pages", "texts", "plain", "linked")]
    everywhere = texts.groupBy("path").agg(*totals)
    share = OTHER_PAGES / F.col("all_pages")
    pages, found, plain, linked = (F.col(c) + share * F.col(f"all_{c}") for c in ("pages", "texts", "plain", "linked"))
    variety = F.greatest(found / pages, F.lit(LEAST_VARIETY))
    outside = F.exists(F.split("path", "/"), lambda step: F.split_part(step, F.lit("."), F.lit(1)).isin(*OUTSIDE, "header"))
    weight = F.when(outside | (linked > MOST_LINKS * (plain + linked)), 0.0).otherwise(plain / pages * variety)
    return texts.join(everywhere, "path").select("host", "path", weight.alias("weight"), variety.alias("variety"))


def _parts(value: list) -> tuple[Part, ...]:
    """Parts read back from JSON."""
    return tuple((_parts(part) if isinstance(part, list) else part, may) for part, may in value)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, its ``wrapper`` and the ``path`` of one of its text slots in each row, from pages with ``host`` and ``html``."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            streams = [json.dumps(stream(page)) for page in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(streams, pa.string())], ["host", "stream"])

    def merge(streams: pd.DataFrame) -> pd.DataFrame:
        ordered = streams.sort_values(["n", "stream"], ascending=[False, True])["stream"]
        wrapper = reduce(align, (_parts(json.loads(s)) for s in ordered))
        return pd.DataFrame({"host": [streams["host"].iloc[0]], "stream": [json.dumps(wrapper)], "n": [int(streams["n"].sum())]})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host, text in ((h, t) for b in batches for h, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            wrapper = _parts(json.loads(text))
            paths = text_slots(wrapper)
            columns = [[host] * len(paths), [expression(wrapper)] * len(paths), paths]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "wrapper", "path"])

    counted = pages.select("host", "html").mapInArrow(fold, "host string, stream string").groupBy("host", "stream").agg(F.count("*").alias("n"))
    # No task aligns more than a few streams: their wrappers are aligned again, until each host has one.
    while True:
        counted = written(counted)
        most = counted.groupBy("host").agg(F.count("*").alias("streams")).agg(F.max("streams")).first()[0] or 0
        if most <= 1:
            return counted.select("host", "stream").mapInArrow(finish, "host string, wrapper string, path string")
        part = F.pmod(F.hash("stream"), F.lit(-(-most // STREAMS_AT_ONCE)))
        counted = counted.groupBy("host", part).applyInPandas(lambda _, rows: merge(rows), "host string, stream string, n bigint")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html", host.alias("host"))
    slots = learn_wrappers(rows).select("host", "path").join(weigh_slots(slot_texts(rows)), ["host", "path"])
    slots = written(slots.groupBy("host").agg(F.collect_list(F.struct("path", "weight", "variety")).alias("slots")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            known = ({s["path"]: (s["weight"], s["variety"]) for s in slots or []} for slots in part.column(3).to_pylist())
            texts = [extract(page, slots) for page, slots in zip(part.column(2).to_pylist(), known)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.join(slots, "host", "left").select("page_id", "url", "html", "slots").mapInArrow(apply, "page_id bigint, url string, text string")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page of the ``pages`` table."""
    return extract_main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
