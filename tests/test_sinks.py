"""Text line output: writer count, refusal to overwrite, reading back."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventflow.sinks.text import lines_as, write_lines


def _parts(path):
    return [p for p in os.listdir(path) if p.startswith("part-")]


def test_one_writer_when_asked_and_no_silent_overwrite(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lines")
    df = spark.range(-5, 200).select(F.col("id").alias("n"))
    write_lines(df, F.col("n"), path, writers=1)
    assert len(_parts(path)) == 1
    assert sorted(r["n"] for r in lines_as(spark, path, "n", "bigint").collect()) == list(range(-5, 200))
    with pytest.raises(AnalysisException):
        write_lines(df, F.col("n"), path)
    write_lines(df.where("n < 0"), F.col("n"), path, writers=3, overwrite=True)
    kept = [p for p in os.listdir(os.path.dirname(path)) if p.startswith("lines.replaced-")]
    assert [spark.read.text(os.path.join(os.path.dirname(path), p)).count() for p in kept] == [205]
    assert sorted(r["n"] for r in lines_as(spark, path, "n", "bigint").collect()) == list(range(-5, 0))


def test_overwrite_refuses_a_folder_it_did_not_write(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(path, "keep.txt"), "w") as f:
        f.write("not ours\n")
    with pytest.raises(AnalysisException):
        write_lines(spark.range(3), F.col("id"), path, overwrite=True)
    assert os.path.exists(os.path.join(path, "keep.txt"))
