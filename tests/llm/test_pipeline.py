"""A small corpus with known toxic, copied, leaked and clean documents through all stages (all texts are made up)."""

import random

import corpus_pipeline


def test_only_the_unwanted_documents_go(spark, tmp_path):
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices("aeinrstlo", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda size: " ".join(rng.choices(vocabulary, k=size)) + "."
    clean = {i: prose(rng.randint(40, 200)) for i in range(240)}
    toxic = {300 + i: f"{prose(30)} You are such a {rng.choice(['grumblord', 'snivelwort'])}, you. {prose(20)}" for i in range(60)}
    copies = {400 + i: clean[i] for i in range(0, 200, 10)}
    items = {i: prose(25) for i in range(8)}
    leaked = {500 + i: f"{prose(60)} {item} {prose(40)}" for i, item in items.items()}
    odd = {600: None, 601: "", 602: "word"}
    documents = [(i, text, "en", "web", len(text or "")) for i, text in (clean | toxic | copies | leaked | odd).items()]
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic] if i % 3]
    folder = str(tmp_path)
    for name, rows, schema in (
        ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", list(items.items()), "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*clean, 600, 602])  # a null and an empty text are copies
    assert {r.doc_id: r.text for r in rows} == {i: (clean | odd)[i] for i in [*clean, 600, 602]}
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    folder = str(tmp_path)
    columns = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
               "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in columns.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
