"""Record text of sales orders and positional CSV binding."""

import tempfile

from pyspark.sql import functions as F

from eventflow.functions.formats import sales_order_text
from eventflow.plans import sales
from eventflow.sources.sales import FIELDS, parse_sales_lines
from eventflow.sources.schemas import SALES_HEADER, SALES_ORDER


def test_record_text_prints_nulls_and_doubles(spark):
    # Invented for this test: whole and fractional prices, and nulls.
    rows = [(810, "2032-07-09", "k-77", "Female", 63, "Tools", 5, 12.0, 60.0),
            (644, "2031-10-30", "k-12", None, None, "Pets", 6, 0.35, 2.1)]
    df = spark.createDataFrame(rows, SALES_ORDER)
    lines = [r[0] for r in df.select(sales_order_text(*[F.col(c) for c in FIELDS])).orderBy(F.lit(1)).collect()]
    assert (
        "SalesOrder{transactionId=810, date=2032-07-09, customerId='k-77', gender='Female', age=63, "
        "productCategory='Tools', quantity=5, pricePerUnit=12.0, totalAmount=60.0}"
    ) in lines
    assert (
        "SalesOrder{transactionId=644, date=2031-10-30, customerId='k-12', gender='null', age=null, "
        "productCategory='Pets', quantity=6, pricePerUnit=0.35, totalAmount=2.1}"
    ) in lines


def test_lines_bind_by_position_and_quarantine(spark):
    # Invented for this test: each line after the first two breaks or bends one rule.
    lines = [
        (1, SALES_HEADER + "\r"),
        (2, "55,2033-01-17,v3,Other,48,Music,9,4.5,40.5\r"),
        (3, "21,2032-04-04,v8,,22,Sport,1,80,80"),
        (4, ""),
        (5, "87,2032-06-21,v1,Female,old,Food,2,3,6"),
        (6, "13,2033-09-08,v5,Female,37,Food,2.5,2,5"),
        (7, "42,2033-02-11,v9,Other,29,Music,3,7"),
        (8, " 60 ,2032-12-01, v2 ,Other,,sport ,,9,9,extra"),
        (9, "# comment"),
        (10, " 7,2033/11/26,v4,Other,,garden tools,,8.50,17"),
    ]
    df = spark.createDataFrame([(s, "f.csv", s, l) for s, l in lines], "seq long, file_name string, line_no int, line string")
    parsed = {r["seq"]: r for r in parse_sales_lines(df).collect()}
    assert set(parsed) == {2, 3, 5, 6, 7, 8, 9, 10}
    assert parsed[2]["reason"] is None and parsed[2]["total_amount"] == 40.5
    assert parsed[3]["reason"] is None and parsed[3]["gender"] is None
    assert parsed[5]["reason"] == "bad age"
    assert parsed[6]["reason"] == "bad quantity"
    assert parsed[7]["reason"].startswith("expected 9 fields")
    assert parsed[8]["reason"].startswith("expected 9 fields")
    assert parsed[9]["reason"].startswith("expected 9 fields")
    assert parsed[10]["reason"] is None and parsed[10]["transaction_id"] == 7 and parsed[10]["age"] is None
    assert parsed[10]["product_category"] == "garden tools" and parsed[10]["price_per_unit"] == 8.5


def test_reloading_a_file_leaves_the_merged_table_unchanged(spark, small_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    typed = sales.typed_sales(spark, small_dir)
    middle = typed.agg(F.max("seq")).first()[0] // 2
    late, early = typed.where(F.col("seq") > middle), typed.where(F.col("seq") <= middle)
    expected = sorted(map(str, sales.merged_sales(spark, small_dir).collect()))
    sales.merge_sales(late, path)
    assert sorted(map(str, sales.merge_sales(early, path).collect())) == expected
    lines = spark.read.parquet(path).count()
    assert sorted(map(str, sales.merge_sales(late, path).collect())) == expected
    assert spark.read.parquet(path).count() == lines
