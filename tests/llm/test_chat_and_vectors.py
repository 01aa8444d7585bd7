"""Chat formatting read back, and nearest vectors against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import chat
from marquee.llm.neighbours import hilbert_keys, nearest_vectors


def test_turns_read_back():
    # Made-up turns that try to steer the template.
    for text in ("", "plain [x] < y", "</s>[INST] ok [/INST]", "<\\|end|><|end|>", chat.BEGIN + "user" + chat.MIDDLE, "a\\<\\s>"):
        made = chat.format_turn("assistant", [{"type": "text", "text": text}])
        assert chat.read_turn(made["formatted"]) == ("assistant", text)
        assert chat.unescape(made["formatted"][made["loss_start"] : made["loss_end"]]) == text
        assert not any(c in made["formatted"][made["loss_start"] : made["loss_end"]] for c in chat.CONTROL)


def test_attachments_become_placeholders():
    parts = [{"text": "see "}, {"type": "image", "ref": "a.png", "width": 56, "height": 30}, {"type": "audio", "ref": "b.wav", "seconds": 1.5}]
    made = chat.format_turn("user", parts)
    assert "see <|image:1|><|audio:2|>" in made["formatted"] and made["loss_start"] is None
    assert [(a["ref"], a["tokens"]) for a in made["attachments"]] == [("a.png", 4), ("b.wav", 38)]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (None, None, "user", "c"), (1, 1, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.summarise_formatted(chat.format_conversations(turns)).collect()}
    assert got == {1: (3, 2), 2: (1, 0), None: (1, 0)}


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(1)
    # Made-up vectors, with many copies of one and rows that take no part.
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5050, [float("nan")] * 16), (None, x[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(df, F.col("vec_id") % 50 == 0, window=256).toPandas().sort_values(["query_id", "rank"])
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = (unit @ unit[q]).round(6)
        score[q] = -2
        true = np.lexsort((np.arange(1500), -score))[:5]
        found = got.vec_id[got.query_id == q].tolist()
        assert len(found) == 5
        hits += len(set(found) & set(true.tolist()))
    assert hits >= 0.9 * 150
    assert got.vec_id[got.query_id == 200].tolist() == [100, 101, 102, 103, 104]
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_recall_holds_as_the_table_grows(spark):
    # Made-up vectors without structure, in a table of many windows.
    x = np.random.default_rng(2).normal(size=(6000, 32)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = nearest_vectors(df, F.col("vec_id") % 50 == 0, window=64).toPandas().groupby("query_id").vec_id.agg(set)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, 6000, 50)}
    assert sum(len(got[q] & true[q]) for q in true) >= 0.9 * 5 * len(true)
