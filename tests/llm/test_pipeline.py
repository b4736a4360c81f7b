"""Test that each pipeline stage handles its target records and leaves the others unchanged."""

from corpus_pipeline import STAGES
from tests.llm.corpus import generate_prose, table, words
from tests.support import collect_rows


def test_every_stage_takes_effect(spark, tmp_path):
    question = " ".join(words("question", 12))
    table(spark, "item_id long, text string", [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    # The low-quality text and the email address are synthetic.
    texts = {n: generate_prose(n, 120) for n in range(40)} | {
        40: generate_prose("long", 350_000),
        41: f"{generate_prose(41, 50)} Write to ada@example.org today.",
        50: None,
        51: "",
        52: " | ".join(words(52, 200)),
        60: generate_prose(3, 120),
        61: generate_prose(4, 120) + " One more.",
        70: f"{generate_prose(70, 50)} {question}",
    }
    rows = [
        (n, text, "xx" if n % 9 else None, ("a", "b", None)[n % 3])
        for n, text in texts.items()
    ]
    rows += [rows[5], (None, generate_prose("no id", 99), "xx", "a")]
    docs = table(
        spark, "doc_id long, text string, lang string, source string", rows
    ).selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'mine' AS {name}" for name in ("kept", "spans", "size", "row", "copy")),
    )

    input_dtypes, outputs = docs.dtypes, []
    for name, stage in STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.drop("copy_").dtypes == input_dtypes
        outputs.append(collect_rows(docs))

    ids = [
        sorted(row["doc_id"] for row in output if row["doc_id"] is not None)
        for output in outputs
    ]
    assert ids[0] == sorted([*range(42), 5, 60, 61, 70])
    assert ids[1:4] == [[*range(42), 70], [*range(42)], [*range(42)]]
    texts[41] = texts[41].replace("ada@example.org", "[EMAIL]")
    for row in outputs[3] + outputs[4]:
        assert (row["text"], row["n_chars"]) == (
            texts[row["doc_id"]],
            len(texts[row["doc_id"]]),
        )
        assert (
            row["kept"]
            == row["spans"]
            == row["size"]
            == row["row"]
            == row["copy"]
            == "mine"
        )
    assert len({(row["doc_id"], row["copy_"]) for row in outputs[4]}) == len(outputs[4])
    assert {row["copy_"] for row in outputs[4]} == {1, 2, 3}
