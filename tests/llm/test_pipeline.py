"""End-to-end pipeline tests on a synthetic corpus with known data quality issues."""

import random

import corpus_pipeline
from reelworks.llm.corpus import stored
from tests.llm.support import make_documents_df, make_df, generate_text
from tests.support import rows

SCHEMA = "doc_id long, text string, lang string, source string"


def write_corpus(
    spark,
    corpus_dir,
    records: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    make_documents_df(spark, records, SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    benchmark_text = generate_text(rng, 30)
    texts = (
        [generate_text(rng, 2000)]
        + [generate_text(rng, 80) for _ in range(159)]
        + [None]
    )
    texts += [f"{generate_text(rng, 50)} {benchmark_text}"] + [
        texts[1],
        texts[0] + " more",
        "",
    ]
    texts += [f"{generate_text(rng, 80)} blorp" for _ in range(35)]
    records = [
        (doc_id, text, "en" if doc_id % 9 else None, "big" if doc_id % 4 else "small")
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, 1, int(doc_id >= 165)) for doc_id in range(200)]
    corpus_dir = write_corpus(
        spark, tmp_path, records + records[:1], labels, [(1, benchmark_text)]
    )

    documents_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_df.dtypes
        documents_df = stored(stage(spark, documents_df, corpus_dir))
        ids_by_stage.append([doc_id for (doc_id,) in rows(documents_df, "doc_id")])
    assert ids_by_stage[:3] == [[0, *range(165)], [*range(162)], [*range(161)]]
    assert (
        ids_by_stage[4]
        == ids_by_stage[3]
        == sorted(set(ids_by_stage[3]) & set(ids_by_stage[2]))
        and 55 < len(ids_by_stage[3]) < 105
    )
    assert rows(documents_df, "slot", "shard") == [
        divmod(position, 16) for position in range(len(ids_by_stage[3]))
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (result_df.columns[-2:], result_df.count()) == (["shard", "slot"], 0)
