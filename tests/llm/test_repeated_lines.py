"""Lines that many documents share, compared with a plain count on small made-up texts."""

from __future__ import annotations

from collections import Counter

import pytest

from marquee.llm.repeated_lines import LineRuns, drop_lines, file_batches

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up texts: missing, empty, blank lines, one line in several spellings, repeats within a text, a long one.
TEXTS = [
    None,
    "",
    "\n\n",
    "Footer É\nown 1",
    "\tfooter É \nown 2\nfooter É",
    "FOOTER É\r\nfooter é\n",
    "footer É",
    "own 2\nown 2\nown 2",
    "own 2",
    "\n".join(f"line {i % 50}" for i in range(20_000)) + "\nfooter É",
    "line 7\nfooter\xa0É",
]


def _plain(texts, least):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    found = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if found[key(line)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("size, least", [(1, 2), (3, 4), (100, 1)])
def test_batches_of_any_size_drop_the_same_lines(spark, size, least):
    rows = [(i if i % 4 else None, text, "mine") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").coalesce(1)
    runs = LineRuns(spark, min_docs=least)
    for at in range(0, len(rows), size):
        runs.add(spark.createDataFrame(rows[at : at + size], docs.schema))
    assert all(len(level) < runs.fanout for level in runs.levels)
    got = [tuple(r)[1:] for r in drop_lines(docs, runs.repeated(), ["doc_id"]).collect()]
    assert sorted(got) == sorted(_plain(TEXTS, least))


def test_empty_tables_and_files(spark, tmp_path):
    docs = spark.createDataFrame([(i, "same\nown") for i in range(12)], "doc_id long, text string")
    docs.repartition(4).write.parquet(str(tmp_path / "some docs"))
    docs = spark.read.parquet(str(tmp_path / "some docs"))
    parts = file_batches(docs, 3)
    assert len(parts) == 3 and sum(part.count() for part in parts) == 12
    runs = LineRuns(spark)
    assert runs.repeated().count() == 0
    runs.add(docs.limit(0))
    assert drop_lines(docs.limit(0), runs.repeated()).count() == 0
    with pytest.raises(ValueError):
        LineRuns(spark, min_docs=0)
