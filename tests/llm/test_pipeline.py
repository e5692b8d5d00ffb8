import corpus_pipeline
from rows import SCHEMA, documents, made_up_texts


def test_stages_take_effect(spark, scratch_dir):
    """Made-up documents: three exact copies, a copy that differs in its spaces, a short text and texts of their own."""
    own = lambda i: " ".join(f"wort{i}n{k * (i + 3) % 101}" for k in range(90))
    texts = [own(0), own(0), own(0).upper(), own(1), own(1).replace(" ", "  "), "zu kurz", None, *[own(i) for i in range(2, 30)]]
    docs = documents(spark, texts)
    held = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        path = f"{scratch_dir}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        held[name] = docs
        if name != "packing":
            assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    ids = {name: {r.doc_id for r in frame.select("doc_id").collect()} for name, frame in held.items()}
    assert ids["quality rules"] == set(range(len(texts))) - {5, 6}
    assert ids["exact dedup"] == ids["quality rules"] - {0, 1}
    assert ids["near-duplicate removal"] <= ids["exact dedup"] and not {3, 4} <= ids["near-duplicate removal"]
    assert ids["mixing sources"] <= ids["near-duplicate removal"] and ids["packing"] == ids["mixing sources"]


def test_empty_and_odd_tables(spark, scratch_dir):
    for k, texts in enumerate(([], made_up_texts(30))):
        folder = f"{scratch_dir}/{k}"
        documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
        assert (corpus_pipeline.run(spark, folder).count() > 0) == bool(texts)
