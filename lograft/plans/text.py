"""Word-count reports over the book text table ``book_lines(file, line)``
and the line-set union with ``article_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lograft.operators import text as T
from lograft.operators.search import search, write_index
from lograft.plans.common import run_folder, table
from lograft.sources.tables import save_report, sink_tsv, stage_table
from lograft.sources.text import scan_text_lines
from lograft.sources.text import union_line_sources as union_sources

# Stop words of the frequent-word report, and its threshold.
FREQUENT_WORD_STOPWORDS = ("tha", "o", "an", "is", "to", "el", "un")
FREQUENT_WORD_THRESHOLD = 3


def _books(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "book_lines")


def word_count_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of whitespace-separated tokens, case and punctuation kept."""
    return T.word_count(_books(spark, base_dir), "whitespace")


WORD_COUNT_WHITESPACE_SQL = """SELECT w AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '\\S+')) AS w FROM book_lines) GROUP BY 1"""


def word_count_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of single-space pieces reduced to their letters, '' included."""
    return T.word_count(_books(spark, base_dir), "letters", keep_empty=True)


WORD_COUNT_LETTERS_SQL = """SELECT regexp_replace(p, '[^\\p{L}]', '', 'g') AS word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS p FROM book_lines) GROUP BY 1"""


def top_words_ascii_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent lower-cased ASCII words, the empty word included."""
    return T.top_words(_books(spark, base_dir), "ascii_lower", 10, keep_empty=True)


def _top_sql(words_sql: str, k: int) -> str:
    return f"""WITH w AS ({words_sql}), c AS (SELECT word, count(*) AS n FROM w GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word DESC LIMIT {k}"""


TOP_WORDS_ASCII_LOWER_SQL = _top_sql(
    "SELECT lower(regexp_replace(t, '[^A-Za-z]', '', 'g')) AS word "
    "FROM (SELECT unnest(regexp_extract_all(line, '\\S+')) AS t FROM book_lines)",
    10,
)


def top_words_delimiters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent delimiter-separated tokens, case kept,
    written as one tab-separated file ordered by count."""
    best = T.top_words(_books(spark, base_dir), "delimiters", 20, keep_empty=False)
    return save_report(best, run_folder(spark, "top_words_delimiters"), "rank")


TOP_WORDS_DELIMITERS_SQL = _top_sql(
    "SELECT unnest(regexp_extract_all(line, '[^ \\t\",()*]+')) AS word FROM book_lines", 20
)


def top_words_delimiters_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent lower-cased delimiter-separated tokens."""
    return T.top_words(_books(spark, base_dir), "delimiters", 20, keep_empty=False, lower=True)


TOP_WORDS_DELIMITERS_LOWER_SQL = _top_sql(
    "SELECT unnest(regexp_extract_all(lower(line), '[^ \\t\",()*]+')) AS word FROM book_lines", 20
)


def top_words_letters_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forty most frequent lower-cased letter-only words, no empty word."""
    return T.top_words(_books(spark, base_dir), "letters_lower", 40, keep_empty=False)


TOP_WORDS_LETTERS_LOWER_SQL = _top_sql(
    "SELECT word FROM (SELECT regexp_replace(p, '[^\\p{L}]', '', 'g') AS word "
    "FROM (SELECT unnest(string_split(lower(line), ' ')) AS p FROM book_lines)) WHERE word <> ''",
    40,
)


def top_h_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent lower-cased delimiter tokens beginning with 'h'."""
    return T.top_words(_books(spark, base_dir), "delimiters", 20, keep_empty=False, lower=True, pattern="h.*")


TOP_H_WORDS_SQL = _top_sql(
    "SELECT word FROM (SELECT unnest(regexp_extract_all(lower(line), '[^ \\t\",()*]+')) AS word "
    "FROM book_lines) WHERE starts_with(word, 'h')",
    20,
)


def frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-stop words seen more than three times (punctuation and non-ASCII removed)."""
    return T.frequent_words(_books(spark, base_dir), FREQUENT_WORD_STOPWORDS, FREQUENT_WORD_THRESHOLD)


FREQUENT_WORDS_SQL = """WITH w AS (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(line, '[!-/:-@\\[-`{-~]|[^\\x00-\\x7F]', '', 'g')), '\\S+')) AS word
  FROM book_lines)
SELECT word, count(*) AS n FROM w
WHERE word NOT IN ('tha', 'o', 'an', 'is', 'to', 'el', 'un') GROUP BY 1 HAVING count(*) > 3"""


def text_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """lines, words and UTF-8 bytes of the book texts."""
    return T.text_stats(_books(spark, base_dir))


TEXT_STATS_SQL = """SELECT count(*) AS lines,
       CAST(coalesce(sum(len(regexp_extract_all(line, '\\S+'))), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) AS chars FROM book_lines"""


def union_line_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book and article lines in one line set, every repeat kept."""
    return union_sources(*[table(spark, base_dir, name, parsed=False) for name in ("book_lines", "article_lines")])


UNION_LINE_SOURCES_SQL = """SELECT file, line FROM book_lines UNION ALL SELECT file, line FROM article_lines"""


def distinctive_words_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words weighed by how much they set each book apart, for keywords and
    search; written as tab-separated part files."""
    run = run_folder(spark, "distinctive_words_by_volume")
    weighed = stage_table(T.distinctive_words(_books(spark, base_dir), run), f"{run}/table")
    sink_tsv(weighed, f"{run}/report")
    return weighed


DISTINCTIVE_WORDS_BY_VOLUME_SQL = """WITH w AS (
  SELECT file, regexp_replace(p, '[^\\p{L}]', '', 'g') AS word
  FROM (SELECT file, unnest(string_split(lower(line), ' ')) AS p FROM book_lines)),
c AS (SELECT file, word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1, 2),
v AS (SELECT word, count(*) AS volumes FROM c GROUP BY 1)
SELECT file, c.word, n, volumes, n * ln((SELECT count(DISTINCT file) FROM c) / volumes) AS weight
FROM c JOIN v ON c.word = v.word"""


def fixed_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word pairs that the books use together far more often than chance would,
    such as names and set phrases."""
    return T.fixed_phrases(_books(spark, base_dir))


FIXED_PHRASES_SQL = """WITH l AS (
  SELECT list_filter(list_transform(string_split(lower(line), ' '), lambda x: regexp_replace(x, '[^\\p{L}]', '', 'g')), lambda x: x <> '') AS w FROM book_lines),
p AS (SELECT unnest(list_transform(range(1, len(w)), lambda i: {'f': w[i], 's': w[i + 1]})) AS p FROM l WHERE len(w) > 1),
c AS (SELECT p.f AS first_word, p.s AS second_word, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT *, CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) AS a, CAST(sum(n) OVER (PARTITION BY second_word) AS DOUBLE) AS b,
             CAST(sum(n) OVER () AS DOUBLE) AS total FROM c),
s AS (SELECT *, 2 * list_sum(list_transform(
        [{'o': n, 'r': a, 'c': b}, {'o': a - n, 'r': a, 'c': total - b}, {'o': b - n, 'r': total - a, 'c': b},
         {'o': total - a - b + n, 'r': total - a, 'c': total - b}],
        lambda x: CASE WHEN x.o > 0 THEN x.o * ln(x.o * total / (x.r * x.c)) ELSE 0 END)) AS score FROM t)
SELECT first_word, second_word, n, score FROM s WHERE n > 3 AND n * total > a * b AND score > 10.83"""


# Searches answered from the index of all books and articles.
PHRASE_SEARCHES = ("tha straße", "2012 09")
WORD_SEARCHES = ("café naïve", "disk imaging")


def search_texts(
    spark: SparkSession, base_dir: str, phrases: tuple[str, ...] = PHRASE_SEARCHES, any_words: tuple[str, ...] = WORD_SEARCHES
) -> DataFrame:
    """Readers' searches over all books and articles, best matches first, from an
    index kept for later searches (see ``operators.search``)."""
    index = f"{run_folder(spark, 'search_texts')}/index"
    write_index(union_sources(_books(spark, base_dir), table(spark, base_dir, "article_lines")), index)
    return search(spark, index, phrases, any_words)


SEARCH_TEXTS_SQL = r"""WITH t AS (
  SELECT row_number() OVER () AS id, file, line, regexp_extract_all(lower(line), '[\p{L}0-9]+') AS w
  FROM (SELECT file, line FROM book_lines UNION ALL SELECT file, line FROM article_lines)),
q AS (SELECT unnest([{'s': 'tha straße', 'a': 'tha', 'b': 'straße', 'exact': true}, {'s': '2012 09', 'a': '2012', 'b': '09', 'exact': true},
                     {'s': 'café naïve', 'a': 'café', 'b': 'naïve', 'exact': false}, {'s': 'disk imaging', 'a': 'disk', 'b': 'imaging', 'exact': false}]) AS q),
r AS (SELECT q, ln((SELECT count(*) FROM t) / count(*) FILTER (WHERE list_contains(w, q.a))) AS ra,
             ln((SELECT count(*) FROM t) / count(*) FILTER (WHERE list_contains(w, q.b))) AS rb FROM q, t GROUP BY q)
SELECT q.s AS search, file, line,
       coalesce(len(list_filter(w, lambda x: x = q.a)) * ra, 0) + coalesce(len(list_filter(w, lambda x: x = q.b)) * rb, 0) AS score
FROM r, t
WHERE CASE WHEN q.exact THEN contains(' ' || array_to_string(w, ' ') || ' ', ' ' || q.a || ' ' || q.b || ' ')
           ELSE list_contains(w, q.a) OR list_contains(w, q.b) END"""


def text_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, words and bytes of the text files at any depth under ``folder``."""
    return T.text_stats(scan_text_lines(spark, folder, recursive=True))
