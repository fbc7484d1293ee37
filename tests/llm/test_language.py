import math
from collections import Counter

from logtally.llm.language import learn_languages, predict_language

from .helpers import documents, prose

SOUNDS = {"xa": ("ka", "lo", "mi"), "xb": ("ren", "tü", "sab"), "xc": ("ol", "in", "lo")}


def corpus(spark):
    parts = [documents(spark, [prose(i, 40, s) for i in range(30)], lang) for lang, s in SOUNDS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(documents(spark, [None, "junk"], None))


def test_held_out_texts(spark):
    model = learn_languages(corpus(spark))
    texts = [prose(100 + i, 12, s) for i in range(20) for s in SOUNDS.values()] + [None, "", " \n", "123 !?", "日本"]
    rows = {r["doc_id"]: r for r in predict_language(documents(spark, texts).selectExpr("*", "1 AS score"), model).collect()}
    assert [rows[i]["lang_pred"] for i in range(60)] == list(SOUNDS) * 20
    assert [rows[i]["lang_pred"] for i in range(60, 64)] == ["und"] * 4
    assert rows[64]["lang_pred"] in SOUNDS
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def plain_bits(word, words, depth=4):
    """Code length of a word by the definition: longest known context first, an escape for each that fails."""
    data, total = f" {word} ".encode(), 0.0
    for i in range(1, len(data)):
        for n in range(min(i, depth), -1, -1):
            context, seen = data[i - n : i], Counter()
            for other in words:
                text = f" {other} ".encode()
                for j in range(max(1, n), len(text)):
                    if text[j - n : j] == context:
                        seen[text[j]] += 1
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if data[i] in seen:
                total += math.log2(whole / seen[data[i]])
                break
            total += math.log2(whole / len(seen))
        else:
            total += 8
    return total


def test_code_lengths_follow_the_definition(spark):
    words = "abba abc bca cab é".split()
    model = learn_languages(documents(spark, [" ".join(words)]))
    for word in ["abba", "abd", "zz", "bcab", "", "é", "abbaabba"]:
        assert math.isclose(model.word_bits([word])[0, 0], plain_bits(word, words), rel_tol=1e-9)


def test_nothing_learned(spark):
    model = learn_languages(documents(spark, ["a"]).limit(0))
    assert [r["lang_pred"] for r in predict_language(documents(spark, ["a b"]), model).collect()] == ["und"]


def test_rare_language_beside_a_large_one(spark):
    large = documents(spark, [prose(i, 2000, SOUNDS["xa"]) for i in range(40)], "xa")
    rare = documents(spark, [prose(1, 60, SOUNDS["xb"])], "xb")
    alone, model = learn_languages(rare, 150), learn_languages(large.unionByName(rare), 150)
    assert model.languages == ["xa", "xb"]
    words = prose(2, 50, SOUNDS["xb"]).split()
    assert (model.word_bits(words)[:, 1] == alone.word_bits(words)[:, 0]).all()
    texts = [prose(100 + i, 12, SOUNDS[lang]) for i in range(10) for lang in ("xa", "xb")]
    rows = {r["doc_id"]: r["lang_pred"] for r in predict_language(documents(spark, texts), model).collect()}
    assert [rows[i] for i in range(20)] == ["xa", "xb"] * 10
