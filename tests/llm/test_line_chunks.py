import random

from logtally.llm.line_chunks import lines_of, without_repeated_passages

from .helpers import documents, prose


def test_chunks_give_the_text_again(spark):
    texts = ["\n".join(prose(100 * i + j, 5) for j in range(i % 30)) for i in range(60)] + ["", "\n\n", "x\n", "\n" * 5000, None]
    rows = documents(spark, texts).select("doc_id", lines_of("text").alias("chunks")).collect()
    assert {r["doc_id"]: None if r["chunks"] is None else "\n".join(r["chunks"]) for r in rows} == dict(enumerate(texts))
    assert all(chunk.split("\n")[0].strip() for r in rows for chunk in (r["chunks"] or [])[1:])


def test_later_copies_of_a_passage_go(spark):
    passage = [prose(i, 12) for i in range(14)]
    texts = ["\n".join([*(prose(1000 * d + j, 8) for j in range(5 + d)), *passage, prose(9000 + d, 8)]) for d in range(6)]
    texts += [None, "", passage[0], "\n\n\n\n\n\n", "\n\n\n\n\n\n"]
    docs = documents(spark, texts).selectExpr("*", "1 AS chunks", "2 AS place")
    rows = {r["doc_id"]: r for r in without_repeated_passages(docs).collect()}
    assert rows[0]["text"] == texts[0]
    for d in range(1, 6):
        left = rows[d]["text"].split("\n")
        own = [line for line in texts[d].split("\n") if line not in passage]
        assert left == own
        assert rows[d]["removed_chunks"] > 0
    assert all(rows[d]["text"] == texts[d] for d in range(6, 11))


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["\n".join(prose(j, 6) for j in range(9))])
    assert {r["text"] for r in without_repeated_passages(docs.unionByName(docs)).collect()} == {docs.first()["text"]}
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_short_passages_in_different_surroundings(spark):
    passages = [[prose(100 * n + i, 9) for i in range(n % 5 + 2)] for n in range(40)]
    own = [[prose(50_000 + 10 * d + j, 7) for j in range(d % 4 + 1)] for d in range(80)]
    texts = ["\n".join([*own[d], *passages[d % 40], *own[d][::-1][:1], f"end {d}"]) for d in range(80)]
    rows = {r["doc_id"]: r for r in without_repeated_passages(documents(spark, texts)).collect()}
    assert all(rows[d]["text"] == texts[d] for d in range(40))
    assert all(rows[d]["text"] == "\n".join([*own[d], own[d][-1], f"end {d}"]) for d in range(40, 80))
    assert all(rows[d]["removed_chunks"] == 1 for d in range(40, 80))


def test_blank_lines_and_repeats_inside_a_text(spark):
    texts = ["a\n\nb\nc", "x\na\nb\n\ny", "one\n\n", "one\n\n", "k\nk\nk", "p\nq\np\nq\np", "\n\na\nb", "a\nc"]
    rows = {r["doc_id"]: r["text"] for r in without_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(8)] == [texts[0], "x\ny", *texts[2:5], "p\nq", "\n", "a\nc"]


def test_rows_are_judged_one_by_one(spark):
    """A shared or missing id does not pass one text's repeats on to another."""
    texts = [(1, "a\nb\nc"), (5, "x\na\nb\ny"), (5, "p\nq\nr\ns"), (None, "u\na\nb"), (None, "v\nw"), (5, "p\nq\nr\ns")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS runs")
    rows = sorted((r.doc_id or 0, r.text, r.removed_chunks) for r in without_repeated_passages(docs).collect())
    assert rows == [(0, "u", 1), (0, "v\nw", 0), (1, "a\nb\nc", 0), (5, "p\nq\nr\ns", 0), (5, "p\nq\nr\ns", 0), (5, "x\ny", 1)]


def test_equals_a_scan_in_order(spark):
    """Passages of two lines and more in random texts, against a plain loop over all documents."""
    rng = random.Random(4)
    texts = ["\n".join(rng.choice("abcdefgh") + rng.choice("xy") for _ in range(rng.randint(0, 9))) for _ in range(150)]
    first, places = {}, {}
    for d, text in enumerate(texts):
        lines = text.split("\n")
        for i, run in enumerate(zip(lines, lines[1:], strict=False)):
            at = first.setdefault(run, (d, i))
            if at[0] != d or i >= at[1] + 2:
                places.setdefault(d, set()).update((i, i + 1))
    expected = {d: "\n".join(x for i, x in enumerate(t.split("\n")) if i not in places.get(d, ())) for d, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in without_repeated_passages(documents(spark, texts)).collect()} == expected
