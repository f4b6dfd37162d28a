import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# All texts and addresses here are made up for the tests.
PROSE = ("The river rose slowly in spring, and the people of the valley moved their boats to higher ground. "
         "Nobody had seen the water this high before, yet they {} the bridge in time. ")
NAMES = ("quality_score", "benchmark_overlaps", "base_spans", "all_spans")


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "which of the seven old lighthouses on the northern coast was built first and by whom")],
                          "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def documents(spark):
    texts = [PROSE.format(f"word{i}") * 2 + f"Number {i} ended well." if i % 2 else "$$ %% " * (20 + i) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, texts[1]), (60, None), (61, ""), (62, "write to ann@example.com today"),
                                                    (62, "write to ann@example.com today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")})
    return docs.withColumns({name: F.concat(F.lit("own "), F.col("doc_id").cast("string")) for name in NAMES})


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_columns_and_bear_odd_rows(spark, folder, stage):
    docs = documents(spark)
    kept = stage[1](spark, docs, folder)
    rows = kept.collect()
    assert kept.columns == docs.columns and rows
    assert all(row[name] == f"own {row.doc_id}" for row in rows for name in NAMES)
    assert stage[1](spark, docs.limit(0), folder).count() == 0


def test_one_of_repeated_rows_stays_and_addresses_go(spark, folder):
    ids = [r.doc_id for r in corpus_pipeline.keep_one_of_each_class(spark, documents(spark), folder).collect()]
    assert len(ids) == len({*ids}) and {60, 61, 62, 1} <= {*ids}
    texts = {r.doc_id: r.text for r in corpus_pipeline.redact_personal_data(spark, documents(spark), folder).collect()}
    assert texts[62] == "write to [EMAIL] today" and texts[60] is None
