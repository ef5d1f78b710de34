"""Personal data, licenses, benchmark passages and chat roles on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from linkrank.llm import chat, decontaminate, licenses, pii


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(re.sub(r"\D", "", v)) <= 19 and luhn(re.sub(r"\D", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15),
}

# Made-up addresses and numbers; the card number is a public test number.
TEXTS = [
    None,
    "",
    "mail joe.b@mail.example.com, or a@b.c_d@e.f; not x@y",
    "é😀 10.0.0.1 and 1.2.3.4.5 and 300.1.1.1",
    "card 4111 1111 1111 1111, typo 4111 1111 1111 1112",
    "call +1 (555) 123-4567 now. Or 1 (555) 765-4321!",
    "write to ann(at)mail(dot)com",
    "7" * 3000 + " " + "a" * 50_000 + " +1" + " " * 3000 + "x",
]


def test_personal_data_matches_plain_patterns_and_adds_variants(spark):
    more = [f"call +1 (555) 123-{i:04d} or +44 20 7946 {i:04d} at 10.0.0.{i}, me{i}@a.example.org, room {i} of 7" for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS + more)], "doc_id long, text string, personal int")
    docs = docs.withColumnRenamed("personal", "other")
    found = pii.with_personal_data(docs, pii.train(docs))
    clean = F.when(F.col("text").isNotNull(), pii.redacted(F.col("text"), F.col("personal")))
    rows = found.select("doc_id", "text", pii.spans_text(F.col("confirmed")).alias("base"), clean.alias("clean")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        spans = [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in PLAIN.items() for m in re.finditer(p, r.text or "") if ok(m.group())]
        assert r.base == ",".join(spans)
    clean = {r.doc_id: r.clean for r in rows}
    assert clean[0] is None and clean[1] == ""
    assert clean[4] == "card [CARD], typo 4111 1111 1111 1112"
    assert clean[6] == "write to [EMAIL]"
    assert clean[5] == "call [PHONE] now. Or [PHONE]!"


@pytest.mark.parametrize("common", [2, 10, 30])
def test_variants_are_found_however_common(spark, common):
    # Made-up contacts: for every 100 plain ones some spelled-out addresses and phone numbers without plus, beside other numbers.
    texts = [f"write to user{i}@mail{i % 7}.example.com or call +1 (555) 123-{i:04d} about order {i * 7919 % 100_003} of 2026-01-{i % 28 + 1:02d}" for i in range(400)]
    texts += [f"write to joe{i}(at)mail{i % 7}(dot)com or call 1 (555) 765-{i:04d} before noon" for i in range(4 * common)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.clean for r in docs.select("doc_id", pii.without_personal_data(F.col("text"), pii.train(docs)).alias("clean")).orderBy("doc_id").collect()]
    assert sum(c == "write to [EMAIL] or call [PHONE] before noon" for c in clean[400:]) >= 0.9 * 4 * common
    assert all(c == re.sub(r"\S+@\S+", "[EMAIL]", re.sub(r"\+1 \S+ \S+", "[PHONE]", t)) for c, t in zip(clean[:400], texts, strict=False))


def test_long_lists_of_numbers_are_cut_without_changing_a_span(spark):
    # Made-up lists in which cards and phone numbers stand beside addresses, decimals and ranges.
    draw = random.Random(3)
    number = lambda: ".".join(str(draw.randrange(300)) for _ in range(draw.choice([2, 4, 4, 4, 4, 5])))
    odd = ["4111 1111 1111 1111", "+49 30 1234567", "+1", "7/8", "12345678901", "-", "5"]
    texts = [" ".join(draw.choice(odd) if draw.random() < rare else number() for _ in range(3000)) for rare in (0, 0.002, 0.02, 0.2)]
    assert max(len(re.findall(pii.LIST, t)) for t in texts) > 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.with_personal_data(docs, {kind: pii.Trees([], float("inf")) for kind in pii.KINDS})
    for r in found.select("text", pii.spans_text(F.col("confirmed")).alias("base")).collect():
        assert r.base == ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in PLAIN.items() for m in re.finditer(p, r.text) if ok(m.group()))


def test_passages_are_found_wherever_a_long_text_is_cut(monkeypatch):
    # Made up: an item of very long words, as links or unspaced scripts have, at every place around the ends of pieces.
    item = " ".join(f"{n:02d}" + "x" * 60 for n in range(20)).encode()
    items = decontaminate.Items([(1, item)], 11, 5, 0.8)
    monkeypatch.setattr(decontaminate, "CHUNK", 4096)
    texts = [(n, b"filler " * n + item + b" filler" * 900) for n in range(0, 900, 13)]
    assert decontaminate.leaks_in(iter(texts), items) == {n: {1: 1.0} for n, _ in texts}


def test_license_templates(spark):
    texts = {
        0: "Released under the MIT License. CC BY-NC; cc by nc",
        1: "This work is licensed under the terms of the GNU General Public License, version 3.",
        2: "licensed under the GNU public license",
        3: None,
        4: "",
        5: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        6: "under the MIT " * 2000,
    }
    frame = spark.createDataFrame(list(texts.items()), "id int, text string")
    found = {r.id: r.s for r in frame.select("id", licenses.license_scan(F.col("text")).alias("s")).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (11, 3, 1, 8, "cc-by-nc,mit")
    assert (found[1].base_labels, found[1].labels) == ("", "gpl,gpl-3")
    assert found[5].labels == "isc"
    assert all(found[i].labels == "" and found[i].n_base == 0 and found[i].first_word is None for i in (2, 3, 4, 6))


def test_benchmark_passages_are_found_and_clean_texts_left_alone(spark):
    draw = random.Random(5)
    words = ["of", "the", "and", *[f"w{i}" for i in range(400)]]
    passage = lambda n: [draw.choice(words) for _ in range(n)]
    items = {i: passage(n) for i, n in enumerate((15, 23, 37, 59, 120, 400))}
    docs, wanted = [], set()
    for i in range(60):
        text = passage(300)
        item = items[i % 6]
        if i % 3 == 0:
            copy = list(item)
            if len(copy) > 50 and i % 2:
                copy[len(copy) // 2] = "edited"
            text[150:150] = copy
            wanted.add((i, i % 6))
        docs.append((i, "\n".join(text).upper() if i % 2 else ", ".join(text)))
    docs += [(100, None), (101, ""), (102, " ".join(items[0][:8])), (103, " ".join(passage(1000) * 300 + items[3]))]
    wanted.add((103, 3))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, ""), (52, "of the and")], "item_id long, text string")
    found = decontaminate.contaminated(frame, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted
    left = decontaminate.without_leaks(frame, benchmark)
    assert {r.doc_id for r in left.collect()} == {d for d, _ in docs} - {d for d, _ in wanted}
    assert decontaminate.contaminated(frame, benchmark.limit(0)).count() == 0


def test_long_benchmark_passages_with_a_new_opening_are_found(spark):
    draw = random.Random(9)  # made-up words
    passage = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [passage(1000) for _ in range(20)]
    docs = [(i, " ".join(passage(200) + passage(60) + item[60:] + passage(200))) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]
    assert all(abs(r.similarity - 936 / 1056) < 0.01 for r in found)


def test_every_passage_above_the_limit_is_found():
    draw = random.Random(10)  # made-up words
    passage = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items, docs = [], []
    for i in range(600):
        item = passage(15 + i % 45)
        new = (len(item) - 4) // 9  # the most new words at the start that leave a similarity of 0.8
        items.append((i, " ".join(item).encode()))
        docs.append((i, " ".join(passage(40) + passage(new) + item[new:] + passage(40)).encode()))
    found = decontaminate.leaks_in(iter(docs), decontaminate.Items(items, 11, 5, 0.8))
    assert {doc: list(leaks) for doc, leaks in found.items()} == {i: [i] for i in range(600)}
    assert decontaminate.leaks_in(iter([(0, b"nothing of them")]), decontaminate.Items(items, 11, 5, 0.8)) == {}


def test_a_large_benchmark_is_searched_for_one_part_after_another(spark, monkeypatch):
    draw = random.Random(11)  # made-up words
    passage = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    items = [(i, passage(30)) for i in range(40)]
    docs = spark.createDataFrame([(i, passage(50) + " " + text) for i, text in items] + [(40, passage(90)), (41, None), (42, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 2000)
    found, left = decontaminate.contaminated(docs, benchmark), decontaminate.without_leaks(docs, benchmark)
    for frame in (found, left):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("found(") <= 1
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(40)]
    assert sorted(r.doc_id for r in left.collect()) == [40, 41, 42]


def test_speakers_are_recovered(spark):
    # Invented chat turns: questions from users, longer answers from assistants, a fifth of the markers missing.
    draw, rows, truth = random.Random(6), [], {}
    for conv in range(60):
        for turn in range(2000 if conv == 0 else 8):
            role = ("user", "assistant")[turn % 2]
            text = f"how is number {turn}?" if role == "user" else f"it is number {turn} " * 12
            truth[conv, turn] = role
            if draw.random() < 0.2:
                rows.append((conv, turn, None, text))
            elif draw.random() < 0.5:
                rows.append((conv, turn, {"user": "human", "assistant": "bot"}[role], text))
            else:
                rows.append((conv, turn, None, {"user": "User: ", "assistant": "### Assistant: "}[role] + text))
    odd = [(900, None, None, None), (901, 0, "tool", ""), (902, 0, "system", "Rules."), (902, 0, "system", "Rules.")]
    frame = spark.createDataFrame(rows + odd, "conv_id long, turn long, role string, text string")
    found = chat.rendered_turns(frame).collect()
    assert len(found) == len(rows) + 3
    right = [r.role == truth[r.conv_id, r.turn] for r in found if r.conv_id < 900]
    assert sum(right) >= 0.99 * len(right)
    assert not any("User:" in r.rendered or "###" in r.rendered for r in found)
    assert [r.rendered for r in found if r.conv_id == 902] == ["<|system|>\nRules.\n<|end|>"]
    assert chat.rendered_turns(frame.limit(0)).count() == 0


def test_transcripts_in_one_text_are_cut_into_turns(spark):
    # Invented chat turns.
    rows = [
        (1, 0, None, "\nUser: How far is it?\r\n\n### Assistant: Two miles.\nOr three.\n> user: Thanks!"),
        (1, 1, None, "Assistant: You're welcome."),
        (2, 0, "user", "What does this mean?\nUser: hi\nAssistant: hello"),
        (3, 0, None, "\n" * 50_000 + "x"),
    ]
    found = chat.rendered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = [(r.conv_id, r.turn, r.segment, r.rendered) for r in found.orderBy("conv_id", "turn", "segment").collect()]
    assert turns[:5] == [
        (1, 0, 0, "<|user|>\nHow far is it?\n<|end|>"),
        (1, 0, 1, "<|assistant|>\nTwo miles.\nOr three.\n<|end|>"),
        (1, 0, 2, "<|user|>\nThanks!\n<|end|>"),
        (1, 1, 0, "<|assistant|>\nYou're welcome.\n<|end|>"),
        (2, 0, 0, "<|user|>\nWhat does this mean?\nUser: hi\nAssistant: hello\n<|end|>"),
    ]
    assert len(turns) == 6


def test_cutting_long_texts_into_pieces_changes_nothing(spark, monkeypatch):
    draw = random.Random(8)
    signs = ["1", "23", "456", ".", "-", " ", " ", "+", "(", ")", "@", "a", "Bc", "\n", ",", "é", "😀", "(at)", "x@y.zz", "10.2.3.4", "+49 30 1234567", "4111 1111 1111 1111"]
    texts = ["".join(draw.choices(signs, k=400)) for _ in range(40)] + [None, ""]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2).cache()
    models = {kind: pii.Trees([], 0.0) for kind in pii.KINDS}  # every proposal counts
    found = []
    for piece in (4096, 20):
        monkeypatch.setattr(pii, "PIECE", piece)
        rows = pii.with_personal_data(docs, models).withColumn("clean", pii.without_personal_data(F.col("text"), models))
        found.append(sorted(rows.collect()[:40]))
        assert [r.clean for r in rows.where("doc_id >= 40").orderBy("doc_id").collect()] == [None, ""]
    assert found[0] == found[1] and any(r.personal for r in found[0])
