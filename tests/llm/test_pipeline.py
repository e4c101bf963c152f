"""The chained stages on the small tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store.materialize(stage(spark, docs, odd))
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.pack(spark, docs, odd)
    assert packed.where("piece = 0").count() == before


def test_one_of_each_group_stays(spark):
    same = " ".join(f"w{i}" for i in range(40))
    rows = [(2, same), (1, same + " x"), (1, same + " x"), (3, "another text"), (None, "no id"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted(
        [("1", same + " x"), ("3", "another text"), ("None", "no id"), ("4", "None")]
    )
