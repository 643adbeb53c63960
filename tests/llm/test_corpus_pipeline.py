import os
import random

import corpus_pipeline
from tripweave.llm import tokens


def test_every_stage_takes_effect_on_what_the_last_one_kept(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.materialized(stage(spark, docs, folder), name)
        assert out.columns == docs.columns
        docs = out
        sizes.append(docs.select("doc_id").distinct().count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] >= sizes[4] > 0
    assert docs.where("text LIKE '%@mail%'").count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()
    row, proto = last.first(), tokens.read_model()
    text = docs.where(docs.doc_id == row["doc_id"]).first()["text"]
    assert tokens.load_model(proto).decode(row["ids"]) == text


def test_rows_without_an_id_or_with_a_shared_one_are_told_apart(spark, scratch_dir):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(40)]
    rows = [(None if i < 20 else 7, text, "web") for i, text in enumerate(texts)]
    copies = [(None, texts[0], "web")] * 2 + [(7, texts[30], "web")] * 3 + [(8, texts[30], "web"), (5, texts[1], "web")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, source string")
    docs.repartition(3).write.parquet(scratch_dir + "/documents")
    for given in (docs, spark.read.parquet(scratch_dir + "/documents")):
        kept = corpus_pipeline.one_of_each_group(spark, given, "").collect()
        assert sorted(r["text"] for r in kept) == sorted(texts)
        assert {r["text"]: r["doc_id"] for r in kept} == {t: i for i, t, _ in rows} | {texts[1]: 5}
        # A single source is taken once, whatever its rows are called.
        mixed = corpus_pipeline.mixed_sources(spark, given, "").collect()
        assert sorted(r["text"] for r in mixed) == sorted(r[1] for r in rows + copies)
