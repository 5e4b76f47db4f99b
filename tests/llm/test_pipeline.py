"""The corpus pipeline, stage by stage, on small and on odd tables."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run
from salesgrid.llm.tables import keep, read


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = read(spark, data_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    has_key = "text RLIKE 'AKIA[A-Z0-9]{12}'"
    for name, stage in STAGES[:-1]:
        keys = docs.where(has_key).count()
        docs = keep(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        counts.append(docs.count())
        if name == "near_duplicates":
            assert docs.select("doc_id").distinct().count() == counts[-1]
        if name == "secrets":
            assert docs.where("text LIKE '%<secret>%'").count() >= keys and not docs.where(has_key).count()
    assert counts[0] > counts[2] == counts[3] > counts[4] > 0
    packed = STAGES[-1][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_run(spark, small_dir):
    assert run(spark, small_dir).where("offset = 0").count() > 0
