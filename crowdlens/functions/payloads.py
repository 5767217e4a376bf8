"""Published clustering payloads: parsing both stored forms, writing canonical JSON.

A payload is an array of records ``{subreddit, cluster, subsize[,
clusterdist]}``.  Older writes used Python literal syntax (single quotes and
``u'...'`` strings); newer ones are JSON.  Both mean the same and are parsed
into one typed array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdlens.functions.columns import col_

PAYLOAD_TYPE = (
    "array<struct<subreddit:string,cluster:int,subsize:bigint,clusterdist:double>>"
)


def _literal_to_json(text: Column) -> Column:
    """Rewrite a Python-literal payload as JSON.

    Turns ``\\xNN`` escapes into ``\\u00NN``, drops ``u`` string prefixes, turns single-quoted strings into
    double-quoted ones (escaping inner double quotes), maps None/True/False
    and drops the long-integer suffix ``L``.
    """
    t = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    t = F.regexp_replace(t, r"(?<=[\[{,:\s])u'", "'")
    t = F.regexp_replace(t, r'"', r'\\"')
    t = F.regexp_replace(t, r"(?<!\\)'", '"')
    t = F.regexp_replace(t, r"\\'", "'")
    t = F.regexp_replace(t, r"(?<=[:\s\[,])None(?=\s*[,}\]])", "null")
    t = F.regexp_replace(t, r"(?<=[:\s\[,])True(?=\s*[,}\]])", "true")
    t = F.regexp_replace(t, r"(?<=[:\s\[,])False(?=\s*[,}\]])", "false")
    return F.regexp_replace(t, r"(?<=[0-9])L(?=\s*[,}\]])", "")


def is_literal_form(value: str | Column) -> Column:
    return col_(value).rlike(r"[{,]\s*u?'subreddit'\s*:")


def parse_payload(value: str | Column) -> Column:
    """The typed record array of a stored payload, in either form.

    A value that is neither fails the job with its text, rather than passing
    for an empty grouping.
    """
    v = col_(value)
    as_json = F.when(is_literal_form(v), _literal_to_json(v)).otherwise(v)
    readable = v.isNull() | F.try_parse_json(as_json).isNotNull()
    unreadable = F.raise_error(F.concat(F.lit("Unreadable clustering payload: "), F.substring(v, 1, 200)))
    return F.when(readable, F.from_json(as_json, PAYLOAD_TYPE)).otherwise(unreadable.cast(PAYLOAD_TYPE))


def _shortest_repr_udf():
    """An Arrow-batched formatter: the shortest decimal that reads back as the same double.

    Built inside a function so that it travels to the workers by value.
    """
    import pandas as pd

    def fmt(d):
        import json as _json
        import math as _math

        return d.map(lambda v: None if v is None or _math.isnan(v) else _json.dumps(float(v)))

    fmt.__annotations__ = {"d": pd.Series, "return": pd.Series}
    return F.pandas_udf(fmt, "string")


def json_double(d: str | Column) -> Column:
    """Shortest round-trip decimal text of a double, as JSON writers print it.

    ``1.5e-05``, ``0.25``, ``2.0``, ``1e+16``.  The JVM's own double printing
    is not always the shortest form, so this small formatting step runs as
    an Arrow-batched pandas UDF on flat rows; it only touches published
    payload records (one per community and key).
    """
    return _shortest_repr_udf()(col_(d))


def payload_record(
    subreddit: str | Column, cluster: str | Column, clusterdist_text: str | Column, subsize: str | Column
) -> Column:
    """One payload record in canonical field order; clusterdist as preformatted text or null."""
    return F.struct(
        col_(subreddit).alias("subreddit"),
        col_(cluster).cast("int").alias("cluster"),
        col_(clusterdist_text).alias("clusterdist"),
        col_(subsize).cast("bigint").alias("subsize"),
    )


def payload_json(records: str | Column) -> Column:
    """Canonical JSON text of collected :func:`payload_record` structs.

    Records sorted by subreddit (binary order); no white space; non-ASCII
    text kept raw; a null clusterdist is left out.
    """
    ordered = F.array_sort(
        col_(records),
        lambda a, b: F.when(a["subreddit"] < b["subreddit"], -1)
        .when(a["subreddit"] > b["subreddit"], 1)
        .otherwise(0),
    )
    text = F.to_json(ordered)
    # clusterdist travelled as text so that its digits are exact; unquote it.
    return F.regexp_replace(text, r'"clusterdist":"([^"]*)"', r'"clusterdist":$1')
