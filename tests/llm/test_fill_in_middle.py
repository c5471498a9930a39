"""Rearranged texts are cut where the key says and can be put together again."""

import hashlib

from pyspark.sql import functions as F

from eventflow.llm.fill_in_middle import original, rearrange_documents, with_middle_last


def _expected(key, text):
    text, n = text or "", len(text or "")
    drawn = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    one, two, rate, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or rate % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_and_round_trip(spark):
    texts = [None, "", "a", "é🙂\n\r\n x", "has <M> in it", "<P", "S><P", "long " * 60_000]
    rows = [(i, texts[i % len(texts)], "kept") for i in range(400)] + [(8, "a", "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = with_middle_last(df).withColumn("again", original(F.col("cut.output"), F.col("cut.form"))).collect()
    key = lambda r: (r[0], r[1] or "")
    for (doc, text, _), row in zip(sorted(rows, key=key), sorted(found, key=key), strict=True):
        assert (tuple(row["cut"]), row["again"], row["n"]) == (_expected(doc, text), text or "", "kept")
    assert {r["cut"]["form"] for r in found} == {"plain", "psm", "spm"}
    assert with_middle_last(df.where("false")).count() == 0


def test_cuts_between_words(spark):
    df = spark.createDataFrame([(i, "one two  three four") for i in range(50)], "doc_id long, text string")
    for row in with_middle_last(df, unit=r"\s*\S+").select("cut.*").where("form <> 'plain'").collect():
        assert row["n"] == 4 and row["prefix_chars"] in (0, 3, 7, 14, 19)


def test_report_of_documents(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in rearrange_documents(spark, odd_dir).collect():
        *cut, output = _expected(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row)[1:] == (*cut, digest(output), digest(texts[row["doc_id"]] or ""))
