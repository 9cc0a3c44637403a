"""End-to-end pipeline tests on a synthetic corpus with known bad records. The toxic term is a made-up word."""

import random

import corpus_pipeline
from tests.llm.corpus import documents, generate_text
from ticketmill.sources.stored import StoredTable


def write_corpus(spark, data_dir, rows, toxic_ids):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(row[0], int(row[0] in toxic_ids)) for row in rows[:300]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(21)
    toxic_ids = set(range(0, 400, 5))
    rows = [
        (
            n,
            f"{generate_text(rng, rng.randint(60, 150))} {'grozz' * (n in toxic_ids)}",
            "xx",
        )
        for n in range(400)
    ]
    unknown_language_text = generate_text(
        rng, 90, ("qw", "yx", "jh", "bbd", "cy", "zzp")
    )
    unidentified_rows = [
        (400, unknown_language_text, None),
        (401, None, "xx"),
        (402, "", "xx"),
    ]
    dedup_cases = [
        (403, rows[1][1], "xx"),
        (404, rows[2][1].upper() + " kalo", "xx"),
        (None, generate_text(rng, 50), "xx"),
    ]
    edge_cases = [rows[3], (405, generate_text(rng, 50_000), None)]
    data_dir = write_corpus(
        spark, tmp_path, rows + unidentified_rows + dedup_cases + edge_cases, toxic_ids
    )

    layout_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {row.doc_id for row in source_df.collect()}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {400, 401, 402}, {403, 404, None}]
    ):
        stage_df = StoredTable(spark, str(tmp_path / "out" / name)).read()
        remaining_ids -= removed_ids
        assert (
            stage_df.columns == source_df.columns
            and {row.doc_id for row in stage_df.collect()} == remaining_ids
        )
    assert sorted(
        row.doc_id for row in layout_df.where("piece = 0").collect()
    ) == sorted(remaining_ids)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], set())
    ).isEmpty()
