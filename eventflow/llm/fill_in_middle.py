"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, which are
marked and put in another order: the model sees both ends before the middle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventflow.llm.common import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and percent of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

CUT = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
)


def rearranged(text: str, key: object, units: regex.Pattern, seed: int = 1) -> tuple:
    """Number of units, form, characters of prefix and middle, and the rearranged text.

    ``units`` matches a whole text as repetitions of its first group; cuts fall
    between these.  The same key and seed always give the same cuts.
    """
    ends = units.fullmatch(text).ends(1)
    n = len(ends)
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, rate, order = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or rate % 100 >= REARRANGED:
        return n, "plain", None, None, text
    a, b = (ends[cut - 1] if cut else 0 for cut in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def with_middle_last(
    df: DataFrame, key: str = "doc_id", column: str = "text", unit: str = "(?s:.)", out: str = "cut", seed: int = 1
) -> DataFrame:
    """Add struct ``out``: n (units), form (plain, psm or spm), prefix_chars, middle_chars and the rearranged ``output``.

    Texts are cut between repetitions of ``unit``, a pattern whose longest
    matches, one after the other, must cover every text; by default each
    character is one.  The text's ``key`` and ``seed``
    decide the cuts.  Null text is empty text and stays plain, as does text that
    already holds a mark.  Repeated rows get equal results, an empty table an
    empty one; a column already named ``out`` is replaced.  While a text is cut,
    every unit takes about 50 bytes.
    """
    # PRUNE drops what the matcher keeps for going back, which a text of ten million units would overflow.
    pattern = f"(?:({unit})(*PRUNE))*"

    @F.arrow_udf(CUT)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        units = regex.compile(pattern)
        for keys, texts in batches:
            rows = [rearranged(text.as_py() or "", k.as_py(), units, seed) for k, text in zip(keys, texts)]
            yield pa.array([dict(zip(CUT.names, row)) for row in rows], to_arrow_type(CUT))

    return df.withColumn(out, cut(F.col(key), F.col(column)))


def original(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def rearrange_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: where it is cut, its form, and digests of the rearranged text and of the text rebuilt from that."""
    cut = with_middle_last(read(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "cut.*")
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
