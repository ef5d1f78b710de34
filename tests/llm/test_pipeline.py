"""The corpus pipeline on small tables with odd rows and extra columns."""

import random

import corpus_pipeline

# All texts are made up for the test.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ", copy int, _kept string, mix_size string, mix_target int, component_id long, label string, found int"


def prose(draw, words=120):
    return " ".join(f"w{draw.randrange(900)}" for _ in range(words))


def folder_of(spark, scratch, docs, schema):
    draw = random.Random(4)
    item = prose(draw, 30)
    tables = {
        "documents": spark.createDataFrame(docs(item), schema),
        "labels": spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)] + [(None, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    def docs(item):
        draw = random.Random(5)
        rows = [(i, prose(draw) + (" vile brute" if i % 3 == 0 else ""), "en", "abc"[i % 3]) for i in range(300)]
        rows += [(400, rows[1][1], "en", "b"), (401, prose(draw) + " " + item + " " + prose(draw), "en", "b")]
        rows += [(402, prose(draw) + " reach me at jo.doe@example.com " + prose(draw), None, None), (403, None, None, None), (404, "", None, "a")]
        rows += [(405, "long " + prose(draw, 20_000), "en", "c"), rows[2], (None, prose(draw), "en", "b")]
        return [(*row, 0, 7, "x", "y", 8, 9, "z", 10) for row in rows]

    folder, kept = folder_of(spark, scratch, docs, COLUMNS + EXTRA), None
    table, columns = spark.read.parquet(f"{folder}/documents.parquet"), None
    columns = table.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        table = stage(spark, table, folder)
        assert table.columns == columns, name
        table.write.parquet(f"{scratch}/stage-{number}")
        table = spark.read.parquet(f"{scratch}/stage-{number}")
        ids = [r.doc_id for r in table.select("doc_id").collect()]
        if number == 0:
            assert not {i for i in range(300) if i % 3 == 0} & set(ids) and {i for i in range(300) if i % 3} <= set(ids)
        if number == 1:
            assert 400 not in ids and ids.count(1) == ids.count(2) == 1 and None in ids
        if number == 2:
            assert 401 not in ids and {1, 2, 402, 405} <= set(ids)
        if number == 3:
            kept = {r.doc_id: r for r in table.collect()}
            assert "[EMAIL]" in kept[402].text and "jo.doe" not in kept[402].text and kept[402].n_chars == len(kept[402].text)
    assert set(ids) <= set(kept) and {r.copy for r in table.select("copy").distinct().collect()} <= {1, 2, 3}


def test_empty_documents(spark, scratch):
    folder = folder_of(spark, scratch, lambda item: [], COLUMNS)
    assert corpus_pipeline.run(spark, folder).count() == 0
