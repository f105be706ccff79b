"""End-to-end pipeline tests on synthetic data. Words prefixed with "zzq" represent toxic terms."""

import hashlib

import corpus_pipeline
from tests.llm.corpora import assert_rows, documents, edge_case_rows, random_words, text
from trailmart.runtime import materialize


def write_corpus_folder(spark, folder, rows, toxic_ids=(), benchmark_items=()):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    labels = [(n, int(n in toxic_ids)) for n, _ in rows]
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            list(enumerate(benchmark_items)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    base = random_words(1, 200)
    passage = random_words(2, 60)
    item = random_words(3, 12)
    clean = [(n, text(random_words(n, 60))) for n in range(100, 200)]
    clean += [
        (1, text(base)),
        (4, text(passage, random_words(4, 50))),
        *edge_case_rows()[2:-4],
        (8, None),
    ]
    toxic = [
        (n, text(random_words(n, 50), [f"zzq{w}" for w in random_words(n, 4)]))
        for n in range(200, 230)
    ]
    duplicates = [
        (2, text(base)),
        (3, text(base[:99], ["other"], base[100:])),
        (None, ""),
        clean[0],
    ]
    overlapping = (5, text(random_words(5, 50), passage, ["end"]))
    trimmed = (5, text(random_words(5, 50), ["end"]))
    excerpt = (6, text(base[:30]))
    contaminated = (7, text(item[6:], random_words(7, 40), item[:6]))
    rows = [*clean, *toxic, *duplicates, overlapping, excerpt, contaminated]
    data_dir = write_corpus_folder(spark, tmp_path, rows, range(200, 230), [text(item)])

    expected_by_stage = [
        [*clean, *duplicates, overlapping, excerpt, contaminated],
        [*clean, overlapping, excerpt, contaminated],
        [*clean, trimmed, contaminated],
        [*clean, trimmed],
    ]
    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes
        expected_with_lengths = [
            (n, doc_text, None if doc_text is None else len(doc_text))
            for n, doc_text in expected
        ]
        assert_rows(docs.select("doc_id", "text", "n_chars"), expected_with_lengths)

    digests = [
        (n, hashlib.sha256((doc_text or "").encode()).hexdigest())
        for n, doc_text in expected
    ]
    assert_rows(
        tokenize(spark, docs, data_dir).select("doc_id", "decoded_sha256"), digests
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [])).collect()
        == []
    )
