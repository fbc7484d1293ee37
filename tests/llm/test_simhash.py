import numpy as np
import xxhash

from logtally.llm.simhash import keep_one_per_group, near_duplicate_groups, near_links

from .helpers import documents, prose


def plain_fingerprint(text):
    words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=2):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= radius:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_groups_equal_all_pairs(spark):
    base = prose(1, 400)
    texts = [base, base.upper(), base + " tail", prose(2, 50), None, "", " \t\n", "One two", "one  TWO", "\xa0", "É one two three"]
    texts += [prose(s, 30) for s in range(3, 40)]
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    component = plain_components(set(prints))
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(component[p], i)
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: first[component[p]] for i, p in enumerate(prints)}


def test_crowded_bands_lose_no_link(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6, dtype=np.int64)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (40, 2))}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = near_links(frame, tile=4).collect()
    assert all(r["src"] in prints and r["dst"] in prints for r in links)
    joined = {p: p for p in prints}
    for _ in range(len(prints)):
        for r in links:
            joined[r["src"]] = joined[r["dst"]] = min(joined[r["src"]], joined[r["dst"]])
    assert joined == plain_components(prints)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(1, 60), prose(1, 60), prose(2, 60), None, ""])
    docs = docs.unionByName(docs.filter("doc_id = 2")).selectExpr("*", "'x' AS component_id")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [prose(i, 60) for i in range(12)]
    ids = [None] * 5 + [7] * 4 + [1, 2, 3]
    rows = [*zip(ids, texts, strict=True), (None, texts[0]), (None, texts[9]), (7, texts[5]), (7, texts[10]), (9, texts[1])]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ids[1] = 9
    assert sorted((r["text"], r["doc_id"] or 0) for r in kept) == sorted((t, i or 0) for i, t in zip(ids, texts, strict=True))
