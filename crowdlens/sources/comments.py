"""Comment sources: the parsed comment log and raw JSON-lines dumps.

The parsed log has one row per dump row with its ``source_file``
(``RC_YYYY-MM``).  Raw dumps arrive as text lines; they are parsed with a
declared schema, never by an inference pass, and lines that are not one
JSON object are kept as flagged rows so that they can be set aside.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.config import DELETED_MARKER
from crowdlens.functions.columns import epoch_seconds, is_clean, period_of, strip_space

COMMENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("gilded", T.IntegerType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("edited", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
    ]
)
COMMENT_LOG_COLUMNS = [f.name for f in COMMENT_LOG_SCHEMA.fields]

# Fields read from each JSON object of a dump line.  They stay variants, so that
# a string and a number of the same digits can be told apart.
DUMP_FIELDS = ["id", "author", "subreddit", "body", "created_utc", "score", "retrieved_on"]
_WRAPPED_SCHEMA = f"map<string, struct<{', '.join(f'{name}: variant' for name in DUMP_FIELDS)}>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_comment_log(spark: SparkSession, path: str) -> DataFrame:
    """The parsed comment log stored as Parquet at ``path``."""
    return spark.read.schema(COMMENT_LOG_SCHEMA).parquet(path)


def scan_periods(log: DataFrame, periods: Iterable[str] | None = None) -> DataFrame:
    """Rows of the chosen periods (all when ``periods`` is None), plus ``period``.

    The predicate is written on the stored ``source_file`` column so that it
    reaches the Parquet reader (row groups of other months are skipped) and,
    on a table partitioned by file, prunes whole folders.
    """
    out = log
    if periods is not None:
        files = sorted({f"RC_{p}" for p in periods})
        out = out.where(F.col("source_file").isin(files))
    return out.select(period_of().alias("period"), *COMMENT_LOG_COLUMNS)


def with_period(log: DataFrame) -> DataFrame:
    """Attach the period taken from the dump file name, never from timestamps."""
    return log.select("id", "source_file", period_of().alias("period"))


def drop_deleted(log: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """Rows whose author is present and not exactly the removed-author marker."""
    a = F.col("author")
    return log.where(a.isNotNull() & (a != F.lit(marker)))


def cleaned_comments(
    log: DataFrame, marker: str = DELETED_MARKER, with_text: bool = False
) -> DataFrame:
    """Cleaned comments with the fields the jobs use.

    A cleaned comment has an author other than the marker and a community.
    Repeats and re-crawls all count.  Output: period, author, community, and
    with ``with_text`` also body and created_utc.
    """
    cols = [period_of().alias("period"), F.col("author"), F.col("subreddit").alias("community")]
    if with_text:
        cols += [F.col("body"), F.col("created_utc")]
    return log.where(is_clean("author", "subreddit", marker)).select(*cols)


def project_comments(log: DataFrame, marker: str = DELETED_MARKER) -> DataFrame:
    """The projection the jobs work from: period, author, community, body, created_utc."""
    return cleaned_comments(log, marker, with_text=True)


# --- raw JSON-lines dumps -------------------------------------------------


def read_dump_files(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """The lines of the dump files at ``path`` (a file or folder), as source_file, line_no, value.

    ``source_file`` is the file's name without extension, such as
    ``RC_2011-03``; lines are numbered from 1.  Without ``numbered`` there is
    no line_no, and the files are read once only.  Large files are read in
    blocks: a first pass counts the lines of each block, and those counts
    turn places within a block into places within the file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.regexp_extract("_metadata.file_name", "^[^.]*", 0).alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        "value",
    )
    if not numbered:
        return lines.select("source_file", "value")
    blocks = lines.groupBy("_file", "_block").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(offsets, ["_file", "_block"]).select(
        "source_file", (F.col("_at") + F.col("_shift") + 1).alias("line_no"), "value"
    )


def parse_dump_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``good`` (the trimmed text is one JSON object) and its top-level fields ``j``.

    The text is parsed as the first of two members of a wrapping object.  Both
    are named after a hash of the text, which the text itself can't hold, so a
    line that closes its object early and goes on adds or loses a member and is
    not good.  Of a repeated key within the object the last value counts.
    """
    name = F.hex(F.xxhash64(text_col))
    wrapped = F.concat(F.lit('{"'), name, F.lit('":'), strip_space(text_col), F.lit(',"end'), name, F.lit('":{}}'))
    parsed = lines.withColumn("_parsed", F.from_json(wrapped, _WRAPPED_SCHEMA, _STRICT_JSON))
    fields, end = F.try_element_at("_parsed", name), F.try_element_at("_parsed", F.concat(F.lit("end"), name))
    good = F.coalesce((F.size("_parsed") == 2) & fields.isNotNull() & end.isNotNull(), F.lit(False))
    return parsed.withColumns({"good": good, "j": F.when(good, fields)}).drop("_parsed")


def _kind(key: str) -> Column:
    return F.schema_of_variant(f"j.{key}")


def string_field(key: str) -> Column:
    """A JSON string value, or null when the key is missing, null or not a string."""
    return F.when(_kind(key) == "STRING", F.try_variant_get(f"j.{key}", "$", "string"))


def _is_number(key: str) -> Column:
    return _kind(key).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def number_text(key: str, text_col: str = "value") -> Column:
    """A JSON number as written in the line, or null when the value is no number.

    Parsing changes how fractions and exponents are written, so these are
    looked up in the text: the last number given for that key, at any depth,
    that equals the parsed one.
    """
    token = f'"{key}"' + r"\s*:\s*(-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    value = F.try_variant_get(f"j.{key}", "$", "double")
    same = F.filter(F.regexp_extract_all(text_col, F.lit(token), F.lit(1)), lambda t: t.try_cast("double") == value)
    whole = F.try_variant_get(f"j.{key}", "$", "string")
    return F.when(_kind(key) == "BIGINT", whole).when(_is_number(key), F.coalesce(F.try_element_at(same, F.lit(-1)), whole))


def created_seconds() -> Column:
    """Whole epoch seconds of ``created_utc``, a JSON number or a numeric string; fractions are floored."""
    number = F.floor(number_text("created_utc").try_cast("decimal(38,18)")).try_cast("bigint")
    return F.coalesce(number, epoch_seconds(string_field("created_utc")))


def read_comments(lines: DataFrame) -> DataFrame:
    """One row per dump line, malformed ones flagged instead of failing.

    Output: period, source_file, line_no, author, community, body,
    created_utc (the value's text), bad.
    """
    return parse_dump_lines(lines).select(
        period_of().alias("period"),
        "source_file",
        "line_no",
        string_field("author").alias("author"),
        string_field("subreddit").alias("community"),
        string_field("body").alias("body"),
        F.coalesce(string_field("created_utc"), number_text("created_utc")).alias("created_utc"),
        (~F.col("good")).alias("bad"),
    )


def cleaned_dump_lines(lines: DataFrame) -> DataFrame:
    """(period, author, community) of each dump line that is a comment by a known author in a community."""
    fields = parse_dump_lines(lines).where("good").select(
        period_of().alias("period"), string_field("author").alias("author"), string_field("subreddit").alias("community")
    )
    return fields.where(is_clean("author", "community", DELETED_MARKER))


def _integer_field(key: str) -> Column:
    """A JSON number without a fraction as an integer, else null."""
    exact = F.when(_is_number(key), F.try_variant_get(f"j.{key}", "$", "decimal(38,18)"))
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def extract_comment_fields(lines: DataFrame) -> DataFrame:
    """Comment fields of the lines that are JSON objects; other lines are left out.

    created_utc becomes whole seconds (fractions floored) from a JSON number
    or numeric string; score and retrieved_on become integers.
    """
    return parse_dump_lines(lines).where("good").select(
        period_of().alias("period"),
        "source_file",
        "line_no",
        string_field("id").alias("id"),
        string_field("author").alias("author"),
        string_field("subreddit").alias("community"),
        string_field("body").alias("body"),
        created_seconds().alias("created_utc"),
        _integer_field("score").alias("score"),
        _integer_field("retrieved_on").alias("retrieved_on"),
    )
