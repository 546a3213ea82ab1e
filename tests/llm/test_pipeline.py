import re
import zlib

import pytest

import corpus_pipeline
from salesmart.llm import queries
from salesmart.llm.secret_scan import MASK
from salesmart.session import materialize
from tests.llm.support import documents, pack_token_ids, generate_text, token_ids
from tests.support import create_df, collect_tuples

BENCHMARK_ITEM = generate_text(30, 99)
# Fake credential used only for testing.
PASSWORD = "3f9a1c77be02d45e86"


def write_tables(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        1: generate_text(200, 1),
        2: generate_text(200, 1),
        3: generate_text(203, 1),
        4: f"{generate_text(90, 4)} {BENCHMARK_ITEM} {generate_text(9, 4)}",
        5: f"{generate_text(60, 5)} password={PASSWORD} {generate_text(9, 5)}",
        6: generate_text(3_000, 6),
        7: None,
        8: "",
        9: "12345 ?!",
    }
    rows = [(doc_id, text, "xx") for doc_id, text in texts.items()]
    unlabelled = [(10, "жщф цхъ"), (11, generate_text(50, 11)), (None, "ka")]
    data_dir = write_tables(spark, tmp_path, rows + unlabelled)
    docs_df, ids_by_stage = queries.read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    assert ids_by_stage == [
        {1, 2, 3, 4, 5, 6, 11, None},
        {1, 4, 5, 6, 11},
        {1, 5, 6, 11},
        {1, 5, 6, 11},
    ]
    masked_text = texts[5].replace(PASSWORD, MASK)
    assert collect_tuples(docs_df.where("doc_id = 5").select("text", "n_chars")) == [
        (masked_text, len(masked_text))
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    checksums = dict(
        collect_tuples(packed_df.where("piece = 0").select("doc_id", "ids_crc32"))
    )
    assert checksums.keys() == ids_by_stage[-1]
    assert checksums[5] == zlib.crc32(pack_token_ids([*token_ids(masked_text), 0]))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.document_licenses, queries.secret_findings, queries.url_verdicts]
)
def test_scan_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "Python|Pandas|Arrow|UDF|ExistingRDD|Cartesian|NestedLoop", plan
    )
