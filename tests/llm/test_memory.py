from __future__ import annotations

from tests.llm.corpus import EDGE_CASE_TEXTS, families, create_documents_df
from tests.support import settings
from tillhouse.llm.jaccard_join import near_duplicate_components
from tillhouse.llm.memory import ARROW_BATCH_BYTES, limit_arrow_batches
from tillhouse.llm.repeated_passages import find_repeated_passages
from tillhouse.llm.segmentation import sample_segmentations


def test_existing_arrow_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    limit_arrow_batches(session, 1000)
    limit_arrow_batches(session, 2000)
    assert session.conf.get(ARROW_BATCH_BYTES) == "1000"


def test_results_are_independent_of_arrow_and_lattice_batch_sizes(spark, pieces):
    docs = create_documents_df(spark, [*EDGE_CASE_TEXTS, *families(21, 4)]).coalesce(2)

    def collect_results(lattice_bytes):
        encoded_df = sample_segmentations(docs, pieces, portion_bytes=lattice_bytes)
        result_dfs = (
            near_duplicate_components(docs),
            find_repeated_passages(docs),
            encoded_df,
        )
        return [{row.doc_id: row for row in df.collect()} for df in result_dfs]

    baseline = collect_results(1 << 20)
    with settings(spark, {ARROW_BATCH_BYTES: "2000"}):
        assert collect_results(500) == baseline
