"""Main text of web pages, found by the pages of a host together.

Pages of one host share a template.  Each page scores its containers by how much
running text they hold outside links; the container's path of tags and classes,
with numbers generalised, gets the page's vote.  The path with the most votes of
a host then tells where the main text of all its pages is, also on pages that
alone would mislead.  A page that has little of its text there, because it is made
by another template, falls back on its own choice.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.batches import slices_by_size
from ballotlens.operators.sizing import broadcast_if_small
from ballotlens.sources.workspace import checkpoint_root

# Quotes hold a value only after an equals sign; nothing is tried twice, so broken tags cost no more than others.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL
)
_CLASS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
# A slash ends an svg tag at once, unless it belongs to a value without quotes.
_VALUE_AT_END = re.compile(r"""=\s*[^\s"'=]+/\Z""")
# Elements whose content is text for the browser, not for readers.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
# Elements that never hold the main text.
ASIDE = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select", "head"}
# Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|header|masthead|footer|side-?bar|aside|widget|related|share|sharing|social|comments?|"
    r"disqus|replies|respond|login|search|pagination|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Marks of parts that may well be longer than the main text.
TALK_WORDS = re.compile(r"(?:^|[\s_-])(?:cookies?|consent|comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
# Names like "has-sidebar" and "comments-open" tell the state of a page, not what a part of it is.
STATE_WORDS = re.compile(r"(?:^|[_-])(?:has|no|with|without|open|closed|enabled|disabled|allowed)(?:$|[_-])", re.IGNORECASE)
# A part's own header, as blogs and newspapers mark it: headline and lead belong to the text.
OWN_HEADER = re.compile(r"(?:entry|post|article|story|news|content)[_-]+header", re.IGNORECASE)
# Elements that hold one piece of text.  Their names often tell what it is about, so that
# only a name made of nothing but marks counts.
SINGLE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"}
# Shares of the page's running text from which on a marked part counts as main text after all,
# for parts about comments or consent, parts named by a mark alone, and others.
ALL, NEARLY_ALL, HALF = 1.0, 0.95, 0.5
CONTAINERS = {"html", "body", "div", "section", "article", "main", "td", "center"}
BLOCKS = CONTAINERS | ASIDE | {
    "form", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "th",
    "blockquote", "pre", "figure", "figcaption", "address", "hr", "fieldset", "details", "summary", "caption",
}
# A start of one of these ends an open element of the same set.
CLOSES_ITSELF = ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"})
VOID = {"hr"}
# Share of the text in a page's own choice that the host's path must hold to be used instead,
# and characters from which on that choice can be an article at all.
FAIR_SHARE, LEAST_ARTICLE = 0.25, 80
ROOT = ""
# Containers and marked parts around a text that are told apart; what lies deeper belongs to the last of them.
DEEPEST, MOST_MARKS = 100, 16
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Which text of an element is read: none, headings and running text, or all.
NOTHING, ONLY_TOLD, EVERYTHING = 0, 1, 2
# Path of containers, text, characters in links, and the element that the text stands in.
Block = tuple[str, str, int, str]


def share_needed(element: str, names: Iterable[str]) -> float:
    """Share of the running text that an element with these classes, id and role must hold to be main text; 0 if unmarked."""
    need = 0.0
    for name in " ".join(names).split():
        if element in SINGLE and not all(map(ASIDE_WORDS.fullmatch, re.split("[_-]+", name))):
            continue
        if ASIDE_WORDS.search(name) and not STATE_WORDS.search(name) and not OWN_HEADER.fullmatch(name):
            need = max(need, ALL if TALK_WORDS.search(name) else NEARLY_ALL if ASIDE_WORDS.fullmatch(name) else HALF)
    return need


def without_asides(
    blocks: list[Block], parts: list[tuple[int, ...]], needs: list[float], articles: list[tuple[int, ...]]
) -> list[Block]:
    """``blocks`` outside marked parts, and inside those that hold the main text in spite of their mark.

    ``parts`` has for each block the marked parts and articles around it, from the outermost
    in, as places in ``needs``; ``articles`` has the same for each article, which comes last.
    """
    worth = [max(0, len(text) - 2 * linked) for _, text, linked, _ in blocks]
    needs = list(needs)
    level = lambda around: max((needs[i] for i in around), default=0.0)
    # The longest article that isn't a comment is the page's own if it outweighs all unmarked text.
    held, outside = [0] * len(needs), 0
    for around, n in zip(parts, worth):
        outside += 0 if level(around) else n
        for i in reversed(around):
            held[i] += n
            if needs[i]:
                break
    own = max((around for around in articles if level(around) < ALL), key=lambda around: held[around[-1]], default=())
    if own and held[own[-1]] > outside:
        for i in own:
            needs[i] = 0.0
    for need in (ALL, NEARLY_ALL, HALF):
        held, total = [0] * len(needs), 0
        for around, n in zip(parts, worth):
            if level(around) <= need:
                total += n
                for i in around:
                    held[i] += n
        needs = [0.0 if was == need and n and n >= need * total else was for was, n in zip(needs, held)]
    levels = [level(around) for around in parts]
    # Main text that is cut into many marked parts has none outside them.
    least = min((found for found, n in zip(levels, worth) if n), default=0.0)
    return [block for block, found in zip(blocks, levels) if found <= least]


def read_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order.

    Menus, notices, comments, scripts and other parts beside the text are left out.
    A class, id or role only hints at such a part: one that holds most of the running
    text, the main element or the page's article stays.  Character references are
    decoded and runs of white space become one space.
    """
    blocks: list[Block] = []
    parts: list[tuple[int, ...]] = []
    needs: list[float] = []
    articles: list[tuple[int, ...]] = []
    # Tag, path, which text is read, the marked parts and articles around, and how many containers there are.
    stack: list[tuple[str, str, int, tuple[int, ...], int]] = [(ROOT, ROOT, EVERYTHING, (), 0)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            block = (stack[-1][1], text, linked, stack[-1][0])
            if text and (stack[-1][2] == EVERYTHING or is_told(block)):
                blocks.append(block)
                parts.append(stack[-1][3])
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if stack[-1][2]:
            pieces.append(text)
            linked += len(text) if in_link else 0

    while at < len(page):
        tag = _TAG.search(page, at)
        if tag is None:
            add(page[at:])
            break
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "a":
                in_link = False
            elif name in BLOCKS:
                end_block()
                while opened[name]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
        elif name == "a":
            in_link = True
        elif name == "br":
            add(" ")
        elif name in RAW and not (name == "svg" and tag[3].endswith("/") and not _VALUE_AT_END.search(tag[3])):
            close = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif name in BLOCKS:
            end_block()
            for same in CLOSES_ITSELF:
                if name in same and stack[-1][0] in same:
                    opened[stack.pop()[0]] -= 1
            if name not in VOID and not tag[3].rstrip().endswith("/"):
                marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _CLASS.finditer(tag[3])} if tag[3] else {}
                parent = stack[-1]
                path, depth = parent[1], parent[4]
                if name in CONTAINERS and depth < DEEPEST:
                    depth += 1
                    classes = ".".join(sorted(_DIGITS.sub("0", marks.get("class", "")).lower().split()))
                    path += f"/{name}.{classes}" if classes else f"/{name}"
                around = parent[3]
                need = 0.0 if name in ("html", "body", "main") else max(share_needed(name, marks.values()), HALF * (name == "form"))
                if name == "main":
                    for i in around:
                        needs[i] = 0.0
                elif (need or (name == "article" and around)) and len(around) < MOST_MARKS:
                    around = (*around, len(needs))
                    needs.append(need)
                    if name == "article":
                        articles.append(around)
                own_header = name == "header" and (opened["article"] or opened["main"])
                if own_header or any(map(OWN_HEADER.fullmatch, marks.get("class", "").split())):
                    read = min(parent[2], ONLY_TOLD)
                else:
                    read = NOTHING if name in ASIDE else parent[2]
                stack.append((name, path, read, around, depth))
                opened[name] += 1
    end_block()
    return without_asides(blocks, parts, needs, articles) if any(needs) else blocks


def is_told(block: Block) -> bool:
    """Whether a block is a heading or running text, and not a label, a date or a list of links."""
    _, text, linked, element = block
    worth = len(text) - 2 * linked
    return worth > 0 and (element in HEADINGS or worth >= 40 or text.rstrip("\"'»”’)]")[-1:] in set(".!?:…。！？؟।"))


def container_scores(blocks: list[Block]) -> dict[str, tuple[float, int]]:
    """Text in each container, and how many of its blocks are headings or running text.

    Running text counts by its length, links against it, and repeated blocks once.
    """
    scores: dict[str, tuple[float, int]] = {}
    parent = lru_cache(None)(lambda path: path.rpartition("/")[0])
    times = Counter(text for _, text, _, _ in blocks)
    seen: set[tuple[str, str]] = set()

    def credit(path: str, worth: float, told: int) -> None:
        score, count = scores.get(path, (0.0, 0))
        scores[path] = score + worth, count + told

    # Texts that occur once can be summed up in their own container first.
    once: dict[str, tuple[float, int]] = {}
    for block in blocks:
        path, text, linked, _ = block
        worth, told = len(text) - 2 * linked, is_told(block)
        if times[text] == 1:
            held = once.get(path, (0.0, 0))
            once[path] = held[0] + worth, held[1] + told
            continue
        while (path, text) not in seen:
            seen.add((path, text))
            credit(path, worth, told)
            path = parent(path)
    for path, held in once.items():
        credit(path, *held)
        while path != ROOT:
            path = parent(path)
            credit(path, *held)
    return scores


def element_of(path: str) -> str:
    """Name of the element that a container path ends in."""
    return re.split(r"[/.]", path.rpartition("/")[2] or " ")[0]


def best_container(scores: dict[str, tuple[float, int]]) -> tuple[str, float]:
    """Path of the container that reads most like an article, and its score.

    An article or main element is preferred.  A container gives way to one inside it that
    holds nearly all its text, if no heading and no running text is left out.
    """
    if not scores:
        return ROOT, 0.0
    rate = lambda path: scores[path][0] * (1.5 if element_of(path) in ("article", "main") else 1.0)
    outer = max(sorted(scores), key=rate)
    inside = [p for p in sorted(scores) if p == outer or (p.startswith(f"{outer}/") and scores[p][1] == scores[outer][1])]
    best = max(inside, key=lambda path: rate(path) * (1 + 0.02 * path.count("/")))
    return best, max(0.0, rate(best))


def text_under(blocks: list[Block], path: str) -> str:
    """Blocks at or below ``path``, joined by line ends, with the headline and text that stand right beside it.

    Without a headline of its own, a container takes the last one before it in the
    containers around it, with the running text that follows there.
    """
    held = [own == path or own.startswith(f"{path}/") for own, *_ in blocks]
    if True not in held:
        return ""
    first, parent = held.index(True), path.rpartition("/")[0]
    around = lambda own: path.startswith(f"{own}/")
    headlines = [k for k in range(first) if blocks[k][3] == "h1" and around(blocks[k][0])]
    start = headlines[-1] if headlines and not any(h and b[3] == "h1" for h, b in zip(held, blocks)) else first
    within = parent != ROOT and element_of(parent) not in ("html", "body")
    for k, block in enumerate(blocks):
        beside = (start <= k < first and around(block[0])) or (within and block[0] == parent)
        held[k] = held[k] or (beside and is_told(block))
    return "\n".join(block[1] for block, h in zip(blocks, held) if h)


def main_text(page: str, voted: str | None) -> str:
    """Main text of a page whose host votes for the container path ``voted``."""
    blocks = read_blocks(page)
    scores = container_scores(blocks)
    if not scores:
        return ""
    own = best_container(scores)[0]
    if voted in scores and (scores[voted][0] >= FAIR_SHARE * scores[own][0] or scores[own][0] < LEAST_ARTICLE):
        return text_under(blocks, voted)
    return text_under(blocks, own)


def host_of(url: str) -> Column:
    """Host of a URL column in lower case; an empty string without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the container path that the host's pages vote for.

    Each page's vote weighs the logarithm of its text's length, so that neither a few
    long pages nor many empty ones decide.
    """

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch, "html"):
                best = [best_container(container_scores(read_blocks(page or ""))) for page in rows.column("html").to_pylist()]
                columns = [rows.column("host"), pa.array([b[0] for b in best]), pa.array([b[1] for b in best], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")
    tally = votes.where("score > 0").groupBy("host", "path").agg(F.sum(F.log1p("score").cast("decimal(20,6)")).alias("votes"))
    return tally.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page; empty if it has none.

    A null page counts as empty; pages without a readable host vote together.  The
    page's source is dropped, other columns are kept, and one named ``text`` is replaced.
    """
    checkpoint_root(pages.sparkSession)
    others = [pages[c] for c in pages.columns if c not in (page, "text")]
    named = pages.select(F.struct(*others).alias("others"), host_of(url).alias("host"), F.col(page).alias("html"))
    winners = winning_paths(named.select("host", "html")).checkpoint()
    source = named.join(broadcast_if_small(winners), "host", "left").select("others", "html", "path")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch, "html"):
                pairs = zip(rows.column("html").to_pylist(), rows.column("path").to_pylist())
                texts = [main_text(content or "", path) for content, path in pairs]
                yield pa.RecordBatch.from_arrays([rows.column("others"), pa.array(texts, pa.string())], ["others", "text"])

    return source.mapInArrow(extract, source.select("others", F.lit("").alias("text")).schema).select("others.*", "text")
