"""The first stages of the corpus pipeline on made-up documents with columns of clashing names."""
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, scratch_dir):
    rng = random.Random(9)
    vocabulary = "the a of river stone walks sings over under green old house tree sun moon bird and with to in".split()
    vocabulary += ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    clean = {i: " ".join(rng.choice(vocabulary) for _ in range(80)) + "." for i in range(40)}
    texts = clean | {100: clean[3], 101: clean[4] + " again", 102: "buy now " * 60, 103: None, 104: "", 105: "too short"}
    rows = [(i, t, "kept", i, -i, "s", "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, row long, n_words long, source string, llr string")
    labels = spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")

    for stage in (corpus_pipeline.reject_junk, corpus_pipeline.drop_near_duplicates):
        docs = corpus_pipeline.saved(stage(spark, docs, scratch_dir), "test-stage")
        assert docs.columns == ["doc_id", "text", "kept", "row", "n_words", "source", "llr"]
    assert sorted(map(tuple, docs.collect())) == [r for r in rows if r[0] in clean]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), scratch_dir).count() == 0
