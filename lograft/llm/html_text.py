"""The main text of web pages, by comparing each page with a neighbour.

Pages of a site share their menus, notices and footers, not their articles.  So
each page is paired with the page of the same host whose URL path is nearest to
its own, their text lines are aligned by a longest common subsequence, and the
shared lines are deleted.

Neighbours also share text that belongs to the article, such as a quotation or a
whole copied story, and boilerplate can change from page to page.  Markup checks
the result where it speaks clearly: a page that marks its article keeps all of
it and nothing else, and elements made for menus, forms, adverts or comments
never hold article text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.llm.texts import ARROW_TYPES, schema_text
from lograft.session import read_table, run_folder

# Elements that begin a new line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content isn't shown as text of the page.
UNSEEN = set("canvas head iframe noscript object script select style svg template textarea title".split())
# Elements for parts of a page other than its article.
APART = set("aside button dialog footer form menu nav".split())
# Words in the class, id or role of such parts.
APART_NAMES = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
HEADERS = {"header", "masthead"}

# Elements whose content is read by rules of its own.
RAW = set("iframe noembed noframes plaintext script style textarea title xmp".split())
# Tags as most pages write them: a name and quoted attributes without references.
START_TAG = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?:[\t\n\r\f ]+[a-zA-Z][a-zA-Z-]*="[^"&]*")*)>')
ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z-]*)="([^"]*)"')
END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")

# What markup says about a line.
OTHER, ARTICLE, MAIN, OUTSIDE = range(4)


class PageLines(HTMLParser):
    """Text lines of a page, each with what its elements say about it.

    Tags in their usual form are read here, which takes far less time; all
    others, and comments and scripts, are left to ``HTMLParser``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int | None]] = [("", OTHER)]  # None: unseen
        self.pieces: list[str] = []
        self.lines: list[str] = []
        self.kinds: list[int] = []

    def updatepos(self, i: int, j: int) -> int:
        return j  # Line numbers, which are counted here, aren't needed.

    def parse_starttag(self, i: int) -> int:
        found = START_TAG.match(self.rawdata, i)
        if not found or found[1].lower() in RAW:
            return super().parse_starttag(i)
        self.handle_starttag(found[1].lower(), [(name.lower(), value) for name, value in ATTRIBUTE.findall(found[2])])
        return found.end()

    def parse_endtag(self, i: int) -> int:
        found = END_TAG.match(self.rawdata, i)
        if not found or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(found[1].lower())
        return found.end()

    def end_line(self) -> None:
        if not self.pieces:
            return
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.lines.append(text)
            self.kinds.append(self.open[-1][1])

    def words_of(self, tag: str, attributes: dict[str, str | None]) -> set[str]:
        names = " ".join(filter(None, (attributes.get(a) for a in ("class", "id", "role")))).lower()
        if not names:
            return set()
        # An element may be named after features around it, such as a sidebar or
        # open comments; for the large ones only whole names count.
        names = re.sub(r"(?<!\S)(has|no|with|without)[-_]\S+", "", names)
        return set(names.split() if tag in ("article", "main", "body", "html") else re.findall("[a-z]+", names))

    def kind_of(self, tag: str, attributes: dict[str, str | None]) -> int | None:
        around = self.open[-1][1]
        if around is None or tag in UNSEEN or "hidden" in attributes:
            return None
        words = self.words_of(tag, attributes) if attributes else set()
        if around == OUTSIDE or tag in APART or words & APART_NAMES and tag not in ("body", "html"):
            return OUTSIDE
        if around == OTHER and (tag == "header" or words & HEADERS and tag not in ("body", "html")):
            return OUTSIDE
        if tag == "article" or around == ARTICLE:
            return ARTICLE
        return MAIN if tag == "main" else around

    def close_to(self, tag: str, within: int = 0) -> None:
        for i in range(len(self.open) - 1, within, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_to("p")
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in VOID:
            # Only elements that may change what is said about a line are followed.
            kind = self.kind_of(tag, dict(attrs))
            if tag in BLOCKS or kind != self.open[-1][1]:
                if tag not in BLOCKS:
                    self.end_line()
                self.open.append((tag, kind))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML knows no self-closing elements: "<div/>" opens one.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag == self.open[-1][0]:
            self.end_line()
            self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None:
            self.pieces.append(data)


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The text lines of a page, white space within each made one space, and
    what markup says about each."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    return page.lines, page.kinds


def place(url: str | None) -> tuple[str | None, str]:
    """Host and path of a URL; no host if it has none."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or None), parts.path.rstrip("/")
    except ValueError:
        return None, ""


def shared_lines(a: Sequence, b: Sequence) -> list[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    A row of the usual table is one large integer with a bit for each place of
    ``a``.  Only some rows are kept; going back, those between are made again."""
    in_b, in_a = set(b), set(a)
    places = [i for i, x in enumerate(a) if x in in_b]
    b = [x for x in b if x in in_a]
    where: dict = {}
    for bit, i in enumerate(places):
        where[a[i]] = where.get(a[i], 0) | 1 << bit
    full = (1 << len(places)) - 1

    def rows(first: int, stretch: Sequence) -> Iterator[int]:
        row = first
        for x in stretch:
            met = row & where[x]
            row = ((row + met) | (row - met)) & full
            yield row

    step = int(len(b) ** 0.5) + 1
    kept = [full]
    for i in range(0, len(b), step):
        *_, last = rows(kept[-1], b[i : i + step])
        kept.append(last)
    found, bit = [], len(places) - 1
    for i in reversed(range(len(kept) - 1)):
        again = [kept[i], *rows(kept[i], b[i * step : (i + 1) * step])]
        j = len(again) - 1
        while j and bit >= 0:
            if again[j] >> bit & 1:
                bit -= 1
            elif not again[j - 1] >> bit & 1:
                j -= 1
            else:
                found.append(places[bit])
                bit, j = bit - 1, j - 1
    return found[::-1]


def article_lines(kinds: Sequence[int]) -> tuple[list[int], bool]:
    """Places of the lines that may belong to the article, and whether those
    shared with the neighbour are to be deleted from them.

    What markup puts into an article stays; without that, the main part of the
    page or else the whole page is compared."""
    part = next((kind for kind in (ARTICLE, MAIN) if kind in kinds), OTHER)
    return [i for i, kind in enumerate(kinds) if kind == part], part != ARTICLE


def common_prefix(a: Column, b: Column) -> Column:
    """Number of characters that two texts without line breaks begin with alike."""
    return F.length(F.regexp_extract(F.concat(a, F.lit("\n"), b), r"^([^\n]*)[^\n]*\n\1", 1))


def nearest_paths(urls: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``near``, the other path of the same host that has
    the longest beginning in common; of several, one next to it in byte order.
    ``urls`` holds each host and path once.

    The nearest path always stands next to a path in byte order.  Rows are
    sorted in ranges, so a host may be of any size; the first row of each range
    is handed to the range before, one row for each task of the sort."""
    spark = urls.sparkSession
    folder = run_folder(spark, "nearest_paths")
    urls.select("host", "path").repartitionByRange("host", "path").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    placed = spark.read.schema("host string, path string, range int").parquet(folder)
    url = F.struct("host", "path")
    first = placed.groupBy("range").agg(F.min(url).alias("first"))
    beyond = first.select("range", F.lead("first").over(Window.orderBy("range")).alias("beyond"))
    after = F.lead(url).over(Window.partitionBy("range").orderBy("host", "path"))
    steps = placed.withColumn("after", after).join(F.broadcast(beyond), "range").withColumn("after", F.coalesce("after", "beyond"))
    pairs = steps.where("after.host = host").select("host", F.col("path").alias("a"), F.col("after.path").alias("b"))
    pairs = pairs.withColumn("alike", common_prefix(F.col("a"), F.col("b")))
    way = lambda x, y: F.struct(F.col(x).alias("path"), F.col(y).alias("near"))
    both = pairs.select("host", "alike", F.explode(F.array(way("a", "b"), way("b", "a"))).alias("way")).select("host", "alike", "way.*")
    return both.groupBy("host", "path").agg(F.max_by("near", F.struct("alike", "near")).alias("near"))


def extract_articles(df: DataFrame, keys: Sequence[str] = ("page_id", "url"), url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The columns ``keys`` with ``text``, the article of each page, and
    ``n_shared``, the number of its lines that its neighbour has too.

    A page that is NULL, empty or without an article has an empty text.  Pages
    without a host in their URL, or alone on their host, have no neighbour.
    Pages with equal host and path are versions of one page: they aren't paired
    with each other, and one of them stands for all as a neighbour.  Repeated
    rows each have a result.  Other columns aren't read.

    Neighbours exchange digests of lines, not texts.  Pages are parsed twice,
    once for the digests and once for the texts, which takes less than keeping
    all texts."""
    spark = df.sparkSession
    rows = df.select(F.struct(*[F.col(f"`{k}`") for k in keys]).alias("page"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"))
    page_type = rows.schema["page"].dataType.simpleString()
    parsed = {"host": "string", "path": "string", "marks": "array<long>"}
    with_texts = parsed | {"texts": "array<string>", "places": "array<int>"}

    def parse(fields: dict[str, str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for url, html in zip(batch.column("url").to_pylist(), batch.column("html")):
                    lines, kinds = page_lines(html.as_py() or "")
                    marks = [xxhash.xxh3_64_intdigest(line) - 2**63 for line in lines]
                    places, compared = article_lines(kinds)
                    texts = [lines[i] for i in places]
                    found.append((*place(url), marks, texts, places if compared else [-1] * len(texts)))
                columns = list(zip(*found)) if found else [()] * len(with_texts)
                columns = [pa.array(c, ARROW_TYPES[kind]) for c, kind in zip(columns, fields.values())]
                yield pa.RecordBatch.from_arrays([batch.column("page"), *columns], names=["page", *fields])

        return rows.mapInArrow(run, f"page {page_type}, {schema_text(fields)}")

    folder = run_folder(spark, "page_marks")
    parse(parsed).where("host is not null").drop("page").write.parquet(folder)
    marked = spark.read.schema(schema_text(parsed)).parquet(folder)
    models = marked.groupBy("host", "path").agg(F.min_by("marks", F.xxhash64("marks")).alias("near_marks"))
    near = nearest_paths(marked.select("host", "path").distinct())
    neighbours = near.join(models.withColumnRenamed("path", "near"), ["host", "near"]).select("host", "path", "near_marks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for marks, near_marks, texts, places in zip(*(batch.column(c) for c in ("marks", "near_marks", "texts", "places"))):
                shared = set(shared_lines(marks.as_py(), near_marks.as_py() or []))
                found.append(("\n".join(t for t, i in zip(texts.as_py(), places.as_py()) if i not in shared), len(shared)))
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("page"), *columns], names=["page", "text", "n_shared"])

    paired = parse(with_texts).join(neighbours, ["host", "path"], "left").select("page", "marks", "near_marks", "texts", "places")
    return paired.mapInArrow(compare, f"page {page_type}, text string, n_shared long").select("page.*", "text", "n_shared")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page, for a corpus of running text."""
    found = extract_articles(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_shared")
