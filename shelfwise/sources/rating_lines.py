"""Parse and validate the lines of semicolon-delimited rating files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The header of a rating file.
HEADER = ("User-ID", "ISBN", "Book-Rating")

STATUS_LOADED = "loaded"

# A field is either fully quoted, with embedded quotes doubled, or unquoted. The quantifiers are
# possessive, so a line of any length is matched in linear time and constant stack space.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}\z"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding ``status``, ``user_id``, ``isbn`` and ``book_rating`` columns.

    ``status`` is ``loaded`` or the first rejection reason that applies: ``malformed``, ``header``,
    ``bad_user``, ``bad_isbn`` or ``bad_rating``. The parsed columns are null for rejected lines.
    Spark's CSV reader is not used because it silently repairs stray quotes that should be reported.
    """
    line = F.regexp_replace("raw_line", r"\r\z", "")
    parsed_df = lines.withColumns(
        {
            "well_formed": F.coalesce(line.rlike(_LINE_PATTERN), F.lit(False)),
            "user_id": _extract_field(line, 1),
            "isbn": _extract_field(line, 2),
            "book_rating": _extract_field(line, 3),
        }
    )
    user_id = F.col("user_id")
    isbn = F.col("isbn")
    rating = F.col("book_rating")
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.array(user_id, isbn, rating) == F.lit(list(HEADER)), "header")
        .when(~user_id.rlike(r"\A[0-9]{1,18}\z"), "bad_user")
        .when(isbn == "", "bad_isbn")
        .when(~rating.rlike(r"\A(0?[0-9]|10)\z"), "bad_rating")
        .otherwise(STATUS_LOADED)
    )
    is_valid = F.col("status") == STATUS_LOADED
    return parsed_df.withColumn("status", status).select(
        *lines.columns,
        "status",
        F.when(is_valid, user_id.try_cast("bigint")).alias("user_id"),
        F.when(is_valid, isbn).alias("isbn"),
        F.when(is_valid, rating.try_cast("bigint")).alias("book_rating"),
    )


def _extract_field(line: Column, group_index: int) -> Column:
    unquoted = F.regexp_replace(
        F.regexp_extract(line, _LINE_PATTERN, group_index), r'\A"|"\z', ""
    )
    return F.replace(unquoted, F.lit('""'), F.lit('"'))
