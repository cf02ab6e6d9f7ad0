"""Numbers of rows and lots of cut texts, on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from closingbell.llm.cutting import compressed, cut_documents
from closingbell.llm.frames import lasting, numbered


def test_numbers_do_not_depend_on_how_files_are_dealt_out(spark, tmp_path):
    spark.range(4000).withColumn("text", F.lit("same")).repartition(6).write.parquet(str(tmp_path / "a b%20é"))
    found = []
    for tasks, cost in (("1", "4194304"), ("64", "1")):
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
        spark.conf.set("spark.sql.files.minPartitionNum", tasks)
        docs = lasting(spark.read.parquet(str(tmp_path / "a b%20é")))
        found.append({(r.row, r.id) for r in numbered(docs).select("row", "id").collect()})
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1] and len({row for row, _ in found[0]}) == 4000


def test_rows_that_share_a_place_in_a_file_are_written_first(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "ids"))
    ids = spark.read.parquet(str(tmp_path / "ids"))
    assert lasting(ids) is ids
    for many in (ids.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))), ids.union(ids),
                 ids.join(spark.createDataFrame([(1,), (1,)], "other int"), F.col("id") >= 5)):
        assert numbered(lasting(many)).select("row").distinct().count() == many.count()


def test_columns_named_as_the_numbering_names_its_own(spark, tmp_path):
    names = ["_metadata", "file_path", "row_path", "row_place", "file_number"]
    spark.range(3).select("id", *[F.lit("mine").alias(n) for n in names]).write.parquet(str(tmp_path / "t"))
    frame = numbered(lasting(spark.read.parquet(str(tmp_path / "t"))), "n")
    assert frame.columns == ["id", *names, "n"]
    assert all(list(r)[1:-1] == ["mine"] * 5 for r in frame.collect())


def test_lots_hold_few_bytes_and_lose_no_text(spark):
    texts = ["abc" * 50, "", None, "x" * 1000, *["ab"] * 40]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    packed = compressed(docs.coalesce(1)).select("doc_id", "packed")
    mark = lambda data, extra: np.frombuffer(data, np.uint8) == ord("a")
    for lot in (1, 100, 1 << 24):
        found = {r.doc_id: r for r in cut_documents(packed, mark, lot).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            text = text or ""
            assert bytes(found[i].kept).decode() == text.replace("a", "") and found[i].n_spans == text.count("a")
