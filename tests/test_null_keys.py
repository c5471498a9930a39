"""A null key is a key like any other for user functions."""

from eventflow.operators.hooks import running_reduce


def test_running_reduce_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "a", 7), (3, None, 11)], "seq long, k string, n long")
    out = running_reduce(df, lambda a, b: a + b, "n", ["seq"], ["k"], "total", "bigint")
    assert sorted((r["seq"], r["k"], r["total"]) for r in out.collect()) == [(1, None, 5), (2, "a", 7), (3, None, 16)]
