import random

from pyspark.sql.functions import col, length

import corpus_pipeline
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import values


def test_each_stage_processes_previous_stage_output(spark, tiny_data, tmp_path):
    source_docs = read_table(spark, tiny_data, "documents")
    quality_docs = source_docs.join(
        read_table(spark, tiny_data, "labels").filter("quality = 1"), "doc_id"
    )
    vocabulary = " ".join(
        values(quality_docs.filter("lang = 'en'").orderBy("doc_id"), "text")
    ).split()
    rng = random.Random(19)
    # Inject synthetic documents sampled from the corpus vocabulary.
    text, passage, unique_text, duplicate_text = (
        " ".join(rng.sample(vocabulary, 900)) + "." for _ in range(4)
    )
    injected = {
        1000: text,
        1001: text + " More.",
        1002: passage,
        1003: f"{passage}\n{unique_text}",
        1004: "BUY!! NOW!! " * 200,
        1005: None,
        None: duplicate_text,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), (None, duplicate_text)]
    ]
    docs = with_conflicting_columns(
        source_docs.union(create_local_df(spark, rows, source_docs.schema)),
        "topic",
        "n_tokens",
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results.get("last", docs), tiny_data).write.parquet(
            str(tmp_path / name)
        )
        results[name] = results["last"] = spark.read.parquet(str(tmp_path / name))
    *filtered_dfs, packed = (results[name] for name, _ in corpus_pipeline.STAGES)
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    accepted, cleaned, deduped, mixed = (
        df.select("doc_id", "text").collect() for df in filtered_dfs
    )

    assert dict(accepted).keys() >= {1000, 1001, 1002, 1003, None} and 1004 not in dict(
        accepted
    )
    assert len(cleaned) == len(accepted) and dict(cleaned)[1003] == unique_text
    assert filtered_dfs[1].filter(~length("text").eqNullSafe(col("n_chars"))).isEmpty()
    assert 1000 in dict(deduped) and 1001 not in dict(deduped)
    assert deduped.count((None, duplicate_text)) == 1 and set(deduped) < set(cleaned)
    assert set(mixed) < set(deduped) and set(values(filtered_dfs[3], "topic")) == {
        "theirs"
    }
    assert set(values(packed, "doc_id")) == {doc_id for doc_id, text in mixed if text}


def test_empty_corpus_produces_no_sequences(spark, tiny_data, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, tiny_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
