"""Each stage of the corpus pipeline on what the one before kept."""

import corpus_pipeline

from eventstar.session import new_run_dir


def test_every_stage_takes_effect(spark, data_dir):
    source = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    # made up for the test: two near copies, a passage that stands twice, and texts without words
    passage = " ".join(f"p{k}" for k in range(60))
    long = " ".join(f"n{k}" for k in range(600))
    first, second = (" ".join(f"{c}{k}" for k in range(300)) for c in "xy")
    added = [(10**6, long), (10**6 + 1, long + " end"), (10**6 + 2, f"{first} {passage}"), (10**6 + 3, f"{passage} {second}"),
             (10**6 + 4, None)]
    docs = docs.unionByName(spark.createDataFrame(added, "doc_id long, text string"), allowMissingColumns=True)
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    columns, folder, kept = docs.columns, new_run_dir(spark, "test-stages"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        kept[name] = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
        assert name == "tokens" or docs.columns == columns
    clean = [i for i, toxic in labels.items() if not toxic]
    assert sum(i in kept["toxicity"] for i in clean) > 0.97 * len(clean)
    assert sum(i in kept["toxicity"] for i in labels if labels[i]) < 0.5 * sum(labels.values())
    near = kept["near duplicates"]
    assert 10**6 in near and 10**6 + 1 not in near and {10**6 + 2, 10**6 + 3} <= set(near)
    cut = kept["repeated passages"]
    assert set(cut) == set(near) and cut[10**6 + 3] == second and cut[10**6 + 2] == near[10**6 + 2]
    assert kept["tokens"].items() <= kept["source mix"].items() <= cut.items()
    assert corpus_pipeline.run(spark, source).count() > 0
