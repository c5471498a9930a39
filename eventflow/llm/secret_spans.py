"""Find secrets in texts: passwords, access keys, long hex strings, and tokens and card numbers that hold a checksum.

An Aho-Corasick automaton runs over each whole text once and reports where a
keyword stands.  Only there a regular expression is tried, anchored at the
keyword.  Tokens and card numbers count only if the checksum inside them is
right, so that other long words and numbers are left alone.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventflow.llm.common import read

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The six letters that end an access token: the CRC-32 of its ``body`` in base 62."""
    value, letters = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        letters = _BASE62[digit] + letters
    return letters


def _right_token(found: re.Match) -> bool:
    return token_checksum(found[1]) == found[2]


def _right_card(found: re.Match) -> bool:
    """Luhn's rule: with every second digit from the right doubled, the digits add up to a multiple of ten."""
    digits = [int(d) for d in reversed(found[0])]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


class Kind(NamedTuple):
    """One kind of secret.  ``keywords`` are lower-case; one of them starts every match of ``pattern``."""

    name: str
    keywords: list[str]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


#: Any 24 hex digits start with one of these; longer keywords are met less often in plain words.
_HEX_STARTS = ["".join(digits) for digits in itertools.product("0123456789abcdef", repeat=4)]

KINDS = [
    Kind(
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
        lambda found: len(found[2]) >= 6,
    ),
    Kind("access", ["akia"], re.compile(r"AKIA[A-Z0-9]+"), lambda found: len(found[0]) >= 20),
    Kind("hex", _HEX_STARTS, re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), lambda found: True),
    # Tokens of code and package hosts: a prefix, 30 random letters or digits, and their checksum.
    Kind(
        "token",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
        re.compile(r"(?<![0-9A-Za-z_])(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
        _right_token,
    ),
    # Payment cards, by the first digits of their issuers.
    Kind(
        "card",
        ["4", "51", "52", "53", "54", "55", "34", "37", "6011", "65"],
        re.compile(r"(?<![0-9A-Za-z])(?:4[0-9]{15}|5[1-5][0-9]{14}|3[47][0-9]{13}|6011[0-9]{12}|65[0-9]{14})(?![0-9A-Za-z])"),
        _right_card,
    ),
]


@cache
def _keywords() -> ahocorasick.Automaton:
    """The automaton of all keywords, built once per process; each gives its length and the kinds it starts."""
    kinds: dict[str, list[int]] = {}
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            kinds.setdefault(word, []).append(number)
    automaton = ahocorasick.Automaton()
    for word, numbers in kinds.items():
        automaton.add_word(word, (len(word), numbers))
    automaton.make_automaton()
    return automaton


def lowered(text: str) -> str:
    """``text`` in lower case with every character in its place: one letter alone would turn into two."""
    return text.replace("İ", "I").lower()


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every secret in ``text``, by start, then in the order of KINDS.

    Matches of one kind do not overlap: the leftmost counts, and one that fails
    its check still uses up its characters.  Those of different kinds may overlap.
    """
    found, free = [], [0] * len(KINDS)
    for last, (length, numbers) in _keywords().iter(lowered(text)):
        start = last - length + 1
        for number in numbers:
            if start < free[number]:
                continue
            kind = KINDS[number]
            match = kind.pattern.match(text, start)
            if match:
                free[number] = match.end()
                if kind.valid(match):
                    found.append((start, number, match.end()))
    return [(KINDS[number].name, start, end) for start, number, end in sorted(found)]


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


@F.arrow_udf(SPANS)
def secret_spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        rows = (secrets_in(text.as_py() or "") for text in batch)
        yield pa.array([[dict(zip(SPANS.elementType.names, s)) for s in spans] for spans in rows], to_arrow_type(SPANS))


def with_secrets(df: DataFrame, column: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: the secrets in ``column`` as an array of kind, start and end in characters, end exclusive.

    Null text holds none, like empty text.  Repeated rows each get the same
    result, an empty table an empty one; a column already named ``out`` is replaced.
    """
    return df.withColumn(out, secret_spans(F.col(column)))


def _of_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many secrets of the plain kinds it holds, a digest of their places, and all secrets found."""
    found = with_secrets(read(spark, base_dir, "documents").select("doc_id", "text"))
    plain = ["assign", "access", "hex"]
    return found.select("doc_id", "secrets").select(
        "doc_id",
        *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(_listed(_of_kind(*plain)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
