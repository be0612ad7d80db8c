"""The corpus pipeline's stages on odd documents, and the whole pipeline on a small folder of tables."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest
from corpora import odd_rows, prose

SHARED = "This long line stands in many documents of the made-up corpus."
COLUMNS = "doc_id long, text string, lang string, n_chars int, _id long, _text string, hash string"


def row(doc: int | None, text: str | None) -> tuple:
    return doc, text, "en", len(text or ""), 7, "x", "y"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up documents, labels and benchmark items; insults with random endings make a document toxic."""
    path, chance = f"file://{tmp_path_factory.mktemp('corpus')}", random.Random(2)
    docs = [row(*r) for r in odd_rows()] + [row(5, prose(4, 60)), row(5, prose(77, 30)), row(None, "no id")]
    labels = []
    for i in range(100, 400):
        text = prose(i, 60)
        if i % 3 == 0:
            text = " ".join(w + chance.choice(["", " grubbel", " snorfed", " blarkiting"]) for w in text.split(" "))
        docs.append(row(i, text))
        labels.append((i, i % 2, int(i % 3 == 0)))
    items = [(i, prose(900 + i, 40)) for i in range(5)] + [(9, None)]
    docs += [row(500 + i, prose(i + 1, 50) + " " + items[i][1]) for i in range(5)]
    docs += [row(600 + i, prose(600, 200) + f" end {i}") for i in range(4)]
    docs += [row(700 + i, SHARED + "\n") for i in range(6)] + [row(720, SHARED + "\n" + prose(720, 40)), row(730, SHARED)]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run_stage(spark, folder: str, name: str, empty: bool = False) -> tuple[Counter, Counter]:
    """All rows before and after a stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.limit(0) if empty else docs
    after = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert after.dtypes == docs.dtypes
    return Counter(map(tuple, docs.collect())), Counter(map(tuple, after.collect()))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filters_keep_odd_documents_and_empty_tables(spark, folder, name):
    before, after = run_stage(spark, folder, name)
    odd = Counter({r: n for r, n in before.items() if r[0] is None or r[0] in (1, 2, 3, 7, 9)})
    assert odd <= after
    assert run_stage(spark, folder, name, empty=True) == (Counter(), Counter())


def test_toxic_documents_go(spark, folder):
    before, after = run_stage(spark, folder, "toxicity")
    gone = {r[0] for r in before - after}
    toxic = {i for i in range(100, 400) if i % 3 == 0}
    assert len(gone & toxic) > 0.95 * len(toxic) and len(gone - toxic) < 10


def test_shared_lines_go_and_so_do_documents_without_other_text(spark, folder):
    before, after = run_stage(spark, folder, "line dedup")
    assert {r[0] for r in before - after} == {*range(700, 706), 720}
    assert after - before == Counter([row(720, prose(720, 40))])


def test_one_near_duplicate_of_each_class_stays(spark, folder):
    before, after = run_stage(spark, folder, "n-gram Jaccard join")
    gone = {r[0] for r in before - after}
    assert {5, 601, 602, 603, *range(701, 706), 730} <= gone and not gone & {4, 600, 700, *range(100, 400)}


def test_documents_with_benchmark_items_go(spark, folder):
    before, after = run_stage(spark, folder, "benchmark decontamination")
    assert {r[0] for r in before - after} == set(range(500, 505))


def test_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    docs = {r["doc_id"] for r in pieces}
    assert {1, 2, 3, 4, 7, 600, 720} <= docs and not docs & {501, 602, 701}
    assert max(r["offset"] + r["length"] for r in pieces) <= 1024
