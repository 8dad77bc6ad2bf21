"""Read and write the catalog as delimited text files in a lossless CSV dialect."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import normalize_columns, read_files

# Maps each header field of a catalog file to its column in the books table.
HEADER_TO_COLUMN = {
    "ISBN": "isbn",
    "Book-Title": "book_title",
    "Book-Author": "book_author",
    "Year-Of-Publication": "year_of_publication",
    "Publisher": "publisher",
    "Image-URL-S": "image_url_s",
    "Image-URL-M": "image_url_m",
    "Image-URL-L": "image_url_l",
}

# Values are quoted, with embedded quotes escaped by doubling; null is an unquoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_catalog_files(
    books: DataFrame, path: str, rows_per_file: int = 500_000
) -> None:
    """Write the books table as CSV files to a new directory.

    Titles may contain line breaks, so the files are not splittable; limiting the size of each
    file keeps the import parallel.
    """
    df = books.select(
        *(books[column].alias(name) for name, column in HEADER_TO_COLUMN.items())
    )
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog files as string columns, lowercasing header names and removing hyphens.

    A missing directory raises immediately. A mismatched header or malformed record fails the task
    that reads it.
    """
    books = read_files(
        spark,
        path,
        ", ".join(f"`{name}` string" for name in HEADER_TO_COLUMN),
        "csv",
        **CSV_OPTIONS,
        multiLine="true",
        enforceSchema="false",
        mode="FAILFAST",
        # By default Spark also reads a quoted empty string as null. With a sentinel that appears
        # in no file, only unquoted empty fields are null.
        nullValue=uuid.uuid4().hex,
    )
    books = normalize_columns(books)
    return books.toDF(*(column.lower() for column in books.columns))
