"""Every stage of the corpus pipeline on made-up odd rows, whose further columns have names that operators use too."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES

CLASHING = (
    "probability", "sampled", "tokens", "mix_lang", "mix_text", "topic", "kept_bytes", "n_bytes", "n_spans", "spans", "cut", "part",
    "others", "component", "component_id", "fingerprint", "text_key", "score", "label", "length", "piece", "value", "row",
)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def odd_documents(spark):
    """Nulls in every column, no text, white space only, a very long text, a repeated row and a repeated id."""
    passage = "One passage that several of the made-up documents share, which is longer than a hundred bytes in all, as it says. "
    texts = [None, "", " \n\t", "short", passage + "a first end", passage + "another end", "word " * 60_000, "é" * 300, "\x00 nul"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[4], (3, "same id, other text", None, None, None), (None, None, None, None, None), (None, "no id", "de", None, 5)]
    return spark.createDataFrame([(*r, *(None if r[0] is None else f"{c} {r[0]}" for c in CLASHING)) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = str(scratch / "odd-labels")
    labels = [(0, 0, 0), (3, 1, 0), (4, 1, None), (6, 0, 1), (None, 1, 0), (5, None, None), (5, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_takes_odd_rows_and_clashing_names(spark, folder, name, stage):
    docs = odd_documents(spark)
    done = stage(spark, docs, folder)
    rows = done.collect()
    assert stage(spark, docs.limit(0), folder).count() == 0
    if name == STAGES[-1][0]:
        assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
        return
    assert done.schema.simpleString() == docs.schema.simpleString()
    for row in rows:
        assert [row[c] for c in CLASHING] == [None if row.doc_id is None else f"{c} {row.doc_id}" for c in CLASHING]
