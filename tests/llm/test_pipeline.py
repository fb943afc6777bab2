"""The stages of the corpus pipeline take effect and hand on whole documents."""

import corpus_pipeline
from hostwatch.llm import texts
from hostwatch.sources import tables


def test_stages(spark, sf001):
    docs = tables.read_table(spark, sf001, "documents")
    folder, columns, sizes = tables.new_run_dir(spark, "pipeline_test"), docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = texts.saved(stage(spark, docs, sf001), folder, str(len(sizes)))
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == sizes[-1]
