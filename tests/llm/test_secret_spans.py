"""Secrets found through keywords equal those that plain patterns find.  All secrets are made up."""

import random
import re

from eventflow.llm.secret_spans import lowered, scan_documents, secrets_in, token_checksum, with_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)


def _plain(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_equals_plain_patterns():
    rng = random.Random(1)
    parts = ["password", "passwd", "SECRET", "toKen", "api_key", "apikey", "AKIA", "akia", "K", "ſ", "İ", "é", "🙂", "\n", " ", "  ", "=", ":", '"', "'"]
    parts += ["abcdef", "0123456789", "deadbeef", "DEADBEEF", "ABCDEFGHIJ", "x", "-", "/", "token=abc", "cafe" * 7]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert [s for s in secrets_in(text) if s[0] in ("assign", "access", "hex")] == _plain(text), text


def test_lower_case_keeps_places():
    letters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert len(lowered(letters)) == len(letters)


def test_checksums_tell_secrets_from_other_strings():
    body = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0"
    token = f"ghp_{body}{token_checksum(body)}"
    assert secrets_in(f"use {token}.") == [("token", 4, 44)]
    assert secrets_in(f"use ghp_{body}000000.") == []
    assert secrets_in("card 4111111111111111, not 4111111111111112 or 94111111111111111") == [("card", 5, 21)]


def test_odd_rows(spark):
    hidden = "password = hunter2hunter2"
    rows = [(1, None, 5), (2, "", 5), (3, hidden, 5), (3, hidden, 5), (4, "x" * 300_000 + " " + hidden, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    found = sorted((r["doc_id"], [tuple(s) for s in r["secrets"]]) for r in with_secrets(df).collect())
    assert found == [
        (1, []), (2, []), (3, [("assign", 0, 25)]), (3, [("assign", 0, 25)]), (4, [("assign", 300_001, 300_026)])
    ]
    assert with_secrets(df.where("false")).count() == 0


def test_report_of_documents(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for row in scan_documents(spark, odd_dir).collect():
        kinds = [s[0] for s in _plain(texts[row["doc_id"]])]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [kinds.count(k) for k in ("assign", "access", "hex")]
        assert row["spans"] == ",".join(f"{k}:{a}:{b}" for k, a, b in secrets_in(texts[row["doc_id"]]))
