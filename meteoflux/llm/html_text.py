"""Main text of web pages: text lines that a page shares with its nearest neighbour by URL are not its own."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.batches import text_slices, texts_of
from meteoflux.llm.neighbours import OWN, in_order
from meteoflux.llm.tables import read_corpus_table, require_whole_number
from meteoflux.llm.url_filters import host_and_path

#: Elements that never hold a page's own text.
SKIPPED = frozenset("""aside button datalist dialog footer form head iframe input menu nav noscript object option script
 select style svg template textarea video audio canvas""".split())
#: Elements whose content is not markup, up to their own end tag.
RAW = frozenset("script style textarea title template noscript iframe".split())
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3
 h4 h5 h6 header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Words of a class, id or role that mark menus, notices, adverts and comments.
MARKS = re.compile(r"""(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|footer|header
 |masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sharing|sidebar
 |social|sponsored?|subscribe|toolbar|widget)(?![a-z])""".replace("\n ", ""), re.I)
#: Names of headings that belong to a text, not to the site around it; and what else marks a header inside an article.
TEXT_HEADERS = re.compile(r"(?<![a-z])(?:article|chapter|content|entry|post|section|story|title)[-_ ]*(?:header|banner)(?![a-z])", re.I)
ANY_HEADER = re.compile(r"(?<![a-z])(?:header|masthead|banner)(?![a-z])", re.I)
#: A neighbour that shares so much of a page's text, in characters, is a near copy of it.
NEAR_COPY = 0.75
#: Those of them that mark texts of others, which may be articles too.
OTHERS = re.compile(r"(?<![a-z])(?:ads?|adverts?|advertisement|comments?|promo|related|replies|respond|sponsored?)(?![a-z])", re.I)
#: Elements that hold a page's text whatever their class says.
UNMARKED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


def text_lines(page: str) -> list[tuple[str, bool]]:
    """Text of each block outside skipped elements, and whether it stands in an article.

    Character references are decoded and white space runs become one blank.  A
    page without ``article`` or ``main`` has no block inside one.  Elements are
    skipped for their class, id or role only if they do not hold the page's
    article, as wrappers named after a sidebar or header beside it do.  Headers
    inside an article, and those named after a post or section, are its headings.
    """
    lines: list[tuple[list[tuple[str, tuple[int, ...]]], bool]] = []  # pieces of text with the marked elements around
    held: list[tuple[str, tuple[int, ...]]] = []
    # element, skipped, in an article, in a main element, marked elements around, in a text of others
    open_: list[tuple[str, bool, bool, bool, tuple[int, ...], bool]] = []
    skipped = inside = in_main = others = False
    marks: tuple[int, ...] = ()
    articles: list[tuple[int, int, tuple[int, ...]]] = []  # articles in main come first, then main, then other articles

    def close() -> None:
        if held:
            lines.append((held.copy(), inside))
            held.clear()

    def within(wrappers: set[int]) -> list[tuple[str, bool]]:
        joined = ((_SPACE.sub(" ", html.unescape("".join(t for t, around in pieces if wrappers.issuperset(around)))).strip(), article)
                  for pieces, article in lines)
        return [x for x in joined if x[0]]

    at = 0
    while tag := _TAG.search(page, at):
        if not skipped:
            held.append((page[at : tag.start()], marks))
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in BLOCKS or name in SKIPPED - RAW:
            close()
        elif name == "br":
            held.append((" ", marks))
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                del open_[depth:]
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        elif name not in VOID and not tag[3].endswith("/"):
            if name == "p" and open_ and open_[-1][0] == "p":
                open_.pop()
            named = [] if name in UNMARKED else ["".join(m) for m in _NAMED.findall(tag[3])]
            named = [(ANY_HEADER if inside else TEXT_HEADERS).sub("", n) for n in named]
            if any(map(MARKS.search, named)):
                marks += (at,)
                others = others or any(map(OTHERS.search, named))
            own = name == "header" and not inside
            skipped = skipped or own or name in SKIPPED
            if name == "main":
                in_main, others = True, False
            if name in ("article", "main"):
                inside = True
                if not skipped and not others:
                    articles.append((1 if name == "main" else 0 if in_main else 2, len(marks), marks))
            open_.append((name, skipped, inside, in_main, marks, others))
        else:
            continue
        skipped, inside, in_main, marks, others = open_[-1][1:] if open_ else (False, False, False, (), False)
    if not skipped:
        held.append((page[at:], marks))
    close()
    # the page's articles are those with the fewest marked elements around them
    first = min((a[:2] for a in articles), default=None)
    wrappers = {m for a in articles if a[:2] == first for m in a[2]}
    if kept := within(wrappers):
        return kept
    # a single marked element around all text only wraps the page
    outermost = {around[:1] for pieces, _ in lines for t, around in pieces if t.strip()}
    return within(set(outermost.pop())) if len(outermost) == 1 else []


def aligned(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    One integer per line of ``a`` holds a bit per line of ``b``: where the
    common length so far does not grow.  Lines that only one side has are left
    out first.
    """
    both = set(a) & set(b)
    rows_of = [i for i, x in enumerate(a) if x in both]
    b = [x for x in b if x in both]
    where: dict[str, int] = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    flat, steps = full, []
    for i in rows_of:
        hit = flat & where[a[i]]
        flat = ((flat + hit) | (flat - hit)) & full
        steps.append(flat)
    out, row, column = set(), len(rows_of) - 1, len(b) - 1
    while row >= 0 and column >= 0:
        if steps[row] >> column & 1:
            column -= 1
        elif row and not steps[row - 1] >> column & 1:
            row -= 1
        else:
            out.add(rows_of[row])
            row, column = row - 1, column - 1
    return out


def own_lines(lines: list[tuple[str, bool]], others: list[list[tuple[str, bool]]]) -> list[str]:
    """Lines of a page without those aligned with equal ones of its neighbours.

    If the page has an article, only that is its text, and its lines stay even
    if shared, since articles quote the same passages.  Copies and near copies of
    the page say nothing about what frames it and are passed over.
    """
    inside = [t for t, article in lines if article]
    if inside:
        return inside
    own, shared = [t for t, _ in lines], set()
    size = sum(map(len, own))
    for other in others:
        same = aligned(own, [t for t, _ in other])
        if sum(len(own[i]) for i in same) < NEAR_COPY * size:
            shared |= same
    return [t for i, t in enumerate(own) if i not in shared]


def extract_main_text(df: DataFrame, key: str, url: str, page: str) -> DataFrame:
    """``key``, ``url`` and ``text`` of every page, blocks joined by an empty line; empty if none is left.

    Pages of one host are ordered by path, and each is compared with the pages
    just before and after it.  Null pages are empty.  Keys are whole numbers.
    """
    require_whole_number(df, key)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def text(before: tuple | None, row: tuple, after: tuple | None) -> tuple:
            near = [r[-1] for r in (before, after) if r and r[2:3] + r[4:5] == row[2:3] + row[4:5]]
            return row[0], row[1], "\n\n".join(own_lines(row[-1], near))

        def out(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["key", "url", "text"])

        before = turn = None
        for batch in text_slices(batches, "page"):
            columns = [batch.column(c).to_pylist() for c in ("key", "url", "_range", "_edge", "host")]
            done = []
            for row in zip(*columns, map(text_lines, texts_of(batch, "page"))):
                if turn and turn[3] == OWN:
                    done.append(text(before, turn, row))
                before, turn = turn, row
            yield out(done)
        if turn and turn[3] == OWN:
            yield out([text(before, turn, None)])

    host, path = host_and_path(F.col(url))
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(page).alias("page"), host.alias("host"), path.alias("path"))
    dealt = in_order(rows, [F.col("host"), F.col("path"), F.col("key")])
    return dealt.drop("path").mapInArrow(extract, "key long, url string, text string").withColumnsRenamed({"key": key, "url": url})


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    text = extract_main_text(read_corpus_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
