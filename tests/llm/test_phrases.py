import random
import re
from collections import Counter, defaultdict

from logtally.llm import phrases
from logtally.llm.phrases import collocations

from .helpers import DOCS


def brute_force(rows, first, least, held=100):
    """The definition, on dictionaries of all phrases."""
    f, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang, text = lang or "und", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    longer = defaultdict(int)
    for p, a in often.items():
        for size in range(2, len(p) - 1):
            for i in range(1, len(p) - size + 1):
                longer[p[0], *p[i : i + size]] = max(longer[p[0], *p[i : i + size]], a)
    ranked = defaultdict(list)
    for (lang, *p), a in often.items():
        if 100 * longer[lang, *p] < held * a:
            cuts = [(f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return {
        (lang, rank, p.decode(), -a, l, r, total[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:first], 1)
    }


def test_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    rng = random.Random(3)
    words = ["a", "B", "new", "york", "city", "É", "é", "x\x00y", "\x1f", "sun", "　", "rise"]
    rows = []
    for i in range(400):
        parts = []
        for _ in range(rng.randint(0, 30)):
            parts.append(rng.choice([rng.choice(words), "new york city", "in the long run", f"w{rng.random()}"]))
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\v"]))
        rows.append((i if i % 9 else None, "".join(parts) if i % 50 else None, rng.choice(["en", "en", "de", None]), "s", 1))
    rows += [(1, "Repeated row here. " * 3000, "en", "s", 1)] * 2 + [(2, "", "fr", "s", 1), (3, "lone", "it", "s", 1)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS prefix", "2 AS next").repartition(5)
    for first, least, held in ((2000, 5, 100), (7, 20, 100), (50, 5, 60)):
        found = collocations(docs, first, least, held_percent=held).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == brute_force(rows, first, least, held)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
