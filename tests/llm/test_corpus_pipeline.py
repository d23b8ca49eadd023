"""End-to-end corpus pipeline tests. The low-quality text and PII are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from hydroprofile.runtime import small_table
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.llm.test_packing import get_token_ids, load


def run_pipeline_on_rows(spark, data_dir: Path, rows, labels):
    """Run the pipeline, check the output columns, and return the output rows by stage name."""
    docs = with_clashing_columns(
        documents(spark, rows), "score", "row", "position", "spans"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    small_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stages = {
        name: pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    columns = [table.column_names for table in stages.values()]
    assert columns == [docs.columns] * 4 + [result.columns]
    return {name: table.to_pylist() for name, table in stages.items()}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    high_quality = [
        (n, generate_text(n, 90), "web" if n < 50 else None) for n in range(60)
    ]
    low_quality = [
        (100 + n, generate_text(n, 90).upper().replace(" ", "## "), "web")
        for n in range(20)
    ]
    blank = [(120, None, "web"), (121, "", "web")]
    duplicates = [
        (200, high_quality[3][1], "web"),
        (201, f"{high_quality[4][1]} More.", "web"),
        high_quality[5],
    ]
    pii_doc = (
        300,
        f"{generate_text(300, 9000)} Ask jane [at] example [dot] org now.",
        "web",
    )
    null_id_doc = (None, generate_text(400, 90), "web")
    labels = [
        (row[0], int(row in high_quality))
        for row in (*high_quality[::2], *low_quality[::2], *blank)
    ]
    stages = run_pipeline_on_rows(
        spark,
        tmp_path,
        [*high_quality, *low_quality, *blank, *duplicates, pii_doc, null_id_doc],
        labels,
    )

    def count_ids(stage):
        return Counter(row["doc_id"] for row in stages[stage])

    assert count_ids("quality_classifier") == Counter(
        [*range(60), 5, 200, 201, 300, None]
    )
    assert (
        count_ids("near_duplicates")
        == count_ids("personal_data")
        == Counter([*range(60), 300])
    )
    texts = {row["doc_id"]: row["text"] for row in stages["personal_data"]}
    assert texts == {n: text for n, text, _ in high_quality} | {
        300: f"{generate_text(300, 9000)} Ask [EMAIL] now."
    }
    assert all(row["n_chars"] == len(row["text"]) for row in stages["personal_data"])
    assert {count_ids("mixing")[n] for n in range(50, 60)} == {2}
    assert max(count_ids("mixing")[n] for n in range(50)) == 1

    packed, tokenizer = {}, load()
    for chunk in sorted(stages["packing"], key=lambda chunk: chunk["start"]):
        packed.setdefault(chunk["row_id"], [chunk["doc_id"]]).extend(chunk["ids"])
    expected = [
        [n, *get_token_ids(tokenizer, texts[n])] for n in count_ids("mixing").elements()
    ]
    assert sorted(packed.values()) == sorted(expected)


def test_empty_corpus_produces_empty_output_at_every_stage(spark, tmp_path):
    assert not any(run_pipeline_on_rows(spark, tmp_path, [], []).values())
