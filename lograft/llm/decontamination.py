"""Benchmark passages inside documents, by Wu-Manber search over words.

An item of a benchmark counts as leaked where a document repeats one of its
windows of ten consecutive words.  The search looks at the last few words of a
stretch as long as a window: a table says how far the stretch can move on
before those words could end inside any window, which skips most of a clean
text.  Where they end a window, the bucket of that ending names the candidates,
and comparing all their words confirms an occurrence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.texts import map_texts
from lograft.session import read_table, run_folder

WINDOW = 10
BLOCK = 3
# Words consist of digits, letters and everything beyond ASCII; upper case
# counts as lower case within ASCII.  Other bytes turn into spaces.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


class WindowSearch:
    """Finds windows of one length, given as (item, words of the item, start)."""

    def __init__(self, length: int, windows: list[tuple[str, list[bytes], int]]):
        self.length, self.block = length, min(BLOCK, length)
        self.longest = length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[tuple[str, list[bytes], int]]] = defaultdict(list)
        for item, words, start in windows:
            for end in range(self.block, length + 1):
                ending = b" ".join(words[start + end - self.block : start + end])
                self.shifts[ending] = min(self.shifts.get(ending, self.longest), length - end)
            self.buckets[ending].append((item, words, start))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        """End position and item of every occurrence of a window in ``words``."""
        length, block, longest, shift_of = self.length, self.block, self.longest, self.shifts.get
        end = length
        while end <= len(words):
            ending = b" ".join(words[end - block : end])
            shift = shift_of(ending, longest)
            if shift:
                end += shift
                continue
            stretch = words[end - length : end]
            for item, other, start in self.buckets[ending]:
                if stretch == other[start : start + length]:
                    yield end, item
            end += 1


def window_searches(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One search per window length: items shorter than ``window`` words are a
    single window each, items without words none."""
    by_length = defaultdict(list)
    for item, text in items:
        words = text_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length].append((item, words, start))
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def find_passages(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
    window: int = WINDOW,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """What each text shares with ``benchmark`` (``item_id, text``): ``id_col``
    and the ``keep`` columns, ``n_words``, ``hits`` (positions of the words
    inside any occurring window) and ``items`` (ids, as text, of the items with
    occurring windows, sorted).

    The search tables of at most ``block_bytes`` of benchmark text travel to
    the tasks at once; a larger benchmark is searched for in several passes
    over the texts, each kept as a table before the next, and the finds are
    joined per row.  NULL texts have no words; a NULL item id counts as an
    empty one; an item id that repeats is one item with the windows of all its
    rows; without items nothing is hit."""
    spark = df.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").alias("passage")
    )
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    passes = -(-size // block_bytes) or 1
    part = F.pmod(F.xxhash64("item", "passage"), F.lit(passes))
    rows = df.select(F.col(f"`{id_col}`"), *[F.col(f"`{k}`") for k in keep if k != id_col], F.col(f"`{text_col}`").alias("_text"))
    kept = rows.columns[:-1]
    found: list[str] = []
    for i in range(passes):
        listed = spark.sparkContext.broadcast([tuple(r) for r in items.where(part == i).collect()])

        def make(listed=listed):
            searches = window_searches(listed.value, window)

            def measure(text: str) -> tuple:
                words = text_words(text)
                hits, matched = set(), set()
                for search in searches:
                    for end, item in search.occurrences(words):
                        hits.update(range(end - search.length, end))
                        matched.add(item)
                return len(words), sorted(hits), sorted(matched)

            return measure

        last = i == passes - 1
        fields = {"_words": "long", f"_hits{i}": "array<int>", f"_items{i}": "array<string>"}
        rows = map_texts(rows, [*kept, *found, *([] if last else ["_text"])], "_text", make, fields)
        found += list(fields)[1:]
        if not last:
            folder = run_folder(spark, "decontamination")
            rows.drop("_words").write.parquet(folder)
            rows = spark.read.parquet(folder)

    def union(kind: str) -> Column:
        return F.array_sort(F.array_distinct(F.concat(*[F.col(c) for c in found if c.startswith(kind)])))

    return rows.select(
        *[F.col(f"`{k}`") for k in kept], F.col("_words").alias("n_words"), union("_hits").alias("hits"), union("_items").alias("items")
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they
    come from and whether there are any."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``df`` that share no passage with ``benchmark``."""
    whole = df.select("doc_id", "text", F.struct("*").alias("_row"))
    return find_passages(whole, benchmark, keep=("_row",)).where(F.size("hits") == 0).select("_row.*")
