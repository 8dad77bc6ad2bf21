"""Entity resolution for catalogue entries that are editions of the same work.

Entries are grouped by match keys rather than compared pairwise, so the cost is linear in the
catalogue size even when thousands of books share a title or an author.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import fold_accents, normalize_name, null_if_empty
from shelfwise.functions.volumes import extract_volume_numbers, strip_volume_markers
from shelfwise.operators.joins import skew_join
from shelfwise.sources.scratch import materialize

# These patterns expect lower-case, accent-folded text. In order, they match bracketed text,
# unbracketed reissue markers at the end of a title, subtitle separators, subtitles that name only
# a genre or format (with spaces removed), and name prefixes and suffixes.
BRACKETED_TEXT_PATTERN = r"(?<=\S)\s*+(?:\([^()]*+\)|\[[^\[\]]*+\])"
REISSUE_PATTERN = (
    r"[\s,:;-]++(?:reissued?|reprint(?:ed)?|unabridged|large print|"
    r"(?:\d+(?:st|nd|rd|th) )?(?:\d+(?:st|nd|rd|th)|new|revised|updated|illustrated|special|"
    r"deluxe|anniversary|paperback|hardcover) ed(?:ition|n?\.?))\s*+\z"
)
SUBTITLE_SEPARATOR_PATTERN = r"[:;|]|\s[-–—]\s"
GENERIC_SUBTITLE_PATTERN = (
    r"\A(?:(?:an?|the|ein|una?)?(?:novel|novell?a|mystery|thriller|romance|memoir|biography|"
    r"autobiography|roman|story|stories|tale|poems|essays)|large(?:type|print)|paperback|"
    r"hardcover|unabridged|reissued?|reprint)\z"
)
NAME_AFFIX_PATTERN = r"\b(?:dr|prof|sir|jr|sr|phd|ii|iii)\b\.?"

# The work key must match exactly. Null detail columns can be imputed from matching entries.
_WORK_KEY = ["main_title", "volumes", "surname", "initial"]
_DETAIL_COLUMNS = ["forename", "subtitles"]


def match_editions_exact(books: DataFrame) -> DataFrame:
    """Map ``isbn`` to ``work_isbn`` by matching title and author, ignoring case and spacing."""
    normalized = books.select(
        "isbn",
        normalize_name(F.col("book_title")).alias("title"),
        normalize_name(F.col("book_author")).alias("author"),
    )
    match_key = F.when(
        F.isnotnull("title") & F.isnotnull("author"), F.struct("title", "author")
    )
    return _assign_work_isbn(
        normalized.groupBy("isbn").agg(F.min(match_key).alias("work")).dropna()
    )


def match_editions_fuzzy(books: DataFrame) -> DataFrame:
    """Return every ISBN with its title, author, ``work_isbn`` and the work's edition count.

    Case, accents, punctuation, spacing, bracketed text, reissue markers and subtitles such as "A
    Novel" are ignored. The rest of the title must match, as must its volume numbers, in any format.
    A missing forename or subtitle is imputed from entries with the same work key if they all agree,
    so "J. Doe" matches "Jane Doe" but does not transitively link that name to "John Doe". An entry
    without a title or author is treated as a separate work.
    """
    entries = materialize(_add_match_keys(_deduplicate_by_isbn(books)))
    unambiguous_details = entries.groupBy(*_WORK_KEY).agg(
        *(
            F.when(F.min(key) == F.max(key), F.min(key)).alias(f"only_{key}")
            for key in _DETAIL_COLUMNS
        )
    )
    is_unmatchable = F.isnull("main_title") | F.isnull("surname")
    match_key = F.struct(
        *_WORK_KEY,
        *(F.coalesce(key, f"only_{key}").alias(key) for key in _DETAIL_COLUMNS),
        F.when(is_unmatchable, F.col("isbn")).alias("alone"),
    )
    enriched = skew_join(entries, unambiguous_details, _WORK_KEY, "left")
    return _assign_work_isbn(
        enriched.select("isbn", "book_title", "book_author", match_key.alias("work"))
    )


def _assign_work_isbn(editions: DataFrame) -> DataFrame:
    editions = materialize(editions)
    works = editions.groupBy("work").agg(
        F.min("isbn").alias("work_isbn"), F.count("*").alias("n_editions")
    )
    return skew_join(editions, works, "work").drop("work")


def _deduplicate_by_isbn(books: DataFrame) -> DataFrame:
    columns = ["book_title", "book_author"]
    n_blanks = sum(
        null_if_empty(F.trim(column)).isNull().cast("int") for column in columns
    )
    most_complete = F.min(F.struct(n_blanks.alias("blanks"), *columns)).alias("entry")
    entries = books.dropna(subset="isbn").groupBy("isbn").agg(most_complete)
    return entries.select("isbn", *(f"entry.{column}" for column in columns))


def _add_match_keys(entries: DataFrame) -> DataFrame:
    title = F.col("title")
    author = F.regexp_replace(
        fold_accents(F.col("book_author")), NAME_AFFIX_PATTERN, " "
    )
    surname_last = F.regexp_replace(author, r"(?s)\A([^,]*+),(.*)\z", "$2 $1")
    cleaned_title = F.regexp_replace(
        F.regexp_replace(title, BRACKETED_TEXT_PATTERN, ""), REISSUE_PATTERN, ""
    )
    segments = F.split(strip_volume_markers(cleaned_title), SUBTITLE_SEPARATOR_PATTERN)
    tokenized = entries.withColumn(
        "title", fold_accents(F.col("book_title"))
    ).withColumns(
        {
            "segments": F.array_remove(
                F.transform(segments, _normalize_alphanumeric), ""
            ),
            "names": F.regexp_extract_all(
                surname_last, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
            ),
        }
    )
    first_name = F.when(F.size("names") > 1, F.get("names", 0))
    subtitles = F.filter(
        "segments",
        lambda segment, i: (i > 0) & ~segment.rlike(GENERIC_SUBTITLE_PATTERN),
    )
    return tokenized.select(
        *entries.columns,
        F.get("segments", 0).alias("main_title"),
        null_if_empty(F.array_join(subtitles, "")).alias("subtitles"),
        F.array_join(extract_volume_numbers(title), ".").alias("volumes"),
        F.try_element_at("names", F.lit(-1)).alias("surname"),
        F.coalesce(F.substring(first_name, 1, 1), F.lit("")).alias("initial"),
        F.when(F.length(first_name) > 1, first_name).alias("forename"),
    )


def _normalize_alphanumeric(text: Column) -> Column:
    return F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{M}\p{N}]+", ""
    )
