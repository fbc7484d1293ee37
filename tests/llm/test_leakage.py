from logtally.llm.leakage import leaked_items, shingles, without_leaks, words_of

from .helpers import documents, prose


def items(spark):
    texts = [prose(1000 + i, 15 + i % 50) + ". " + prose(2000 + i, 4) + "." for i in range(150)] + ["Two words", None, "?!"]
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"), texts


def corpus(spark, texts):
    out = [prose(i, 300) for i in range(60)]
    for i in range(0, 60, 3):
        text = texts[i * 2].upper() if i % 2 else texts[i * 2].replace(" ", " \n ")
        words = out[i].split()
        out[i] = " ".join([*words[: i * 4], text, *words[i * 4 :]])
    out[1] += " " + " ".join(texts[5].split()[:8])  # too little of an item
    return documents(spark, [*out, None, "", "so two, words!", prose(1, 20000) + " " + texts[7]]).selectExpr("*", "0 AS item_id")


def expected(texts, docs):
    found = set()
    for row in docs.collect():
        words = words_of(row["text"])
        for item, text in enumerate(texts):
            parts = shingles(words_of(text))
            width = len(next(iter(parts))) if parts else 0
            runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if width else set()
            if parts and len(parts & runs) >= 0.8 * len(parts):
                found.add((row["doc_id"], item))
    return found


def test_finds_what_a_full_comparison_finds(spark):
    benchmark, texts = items(spark)
    docs = corpus(spark, texts)
    whole = expected(texts, docs)
    assert len(whole) >= 22
    assert {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, benchmark).collect()} == whole
    assert {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, benchmark, index_bytes=20_000).collect()} == whole


def test_filter(spark):
    benchmark, texts = items(spark)
    docs = corpus(spark, texts)
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(64)) - {d for d, _ in expected(texts, docs)}
    assert without_leaks(docs, benchmark.limit(0)).count() == 64
    assert without_leaks(docs.limit(0), benchmark).count() == 0
